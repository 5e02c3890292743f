"""Build the patient master table and its reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from wardlake.functions.clinical import AGE_REFERENCE_YEAR, age
from wardlake.functions.columns import nulls_last_sort_key
from wardlake.functions.parsing import parse_date, coerce_column
from wardlake.functions.text import UNKNOWN, informative
from wardlake.operators.cleaning import standardize
from wardlake.scaling.frames import union_by_name
from wardlake.scaling.ordering import first_per_key
from wardlake.scaling.scratch import checkpoint
from wardlake.schemas import STRING, TIMESTAMP_NTZ, make_struct_type

PATIENT_MARKER = "patients"
SITES = ("alpha", "beta")
DETAIL_COLUMNS = ("first_name", "last_name", "gender", "birth_date")
MASTER_COLUMNS = ("patient_id", *DETAIL_COLUMNS, "site")

# Site-specific column aliases, after names are standardised and structs are flattened.
SITE_COLUMN_ALIASES = {
    "patient_id": ("patientid",),
    "first_name": ("name_given",),
    "last_name": ("name_family",),
    "gender": ("sex",),
    "birth_date": ("date_of_birth", "birthdate"),
    "phone": ("contact_phone",),
    "city": ("contact_address_city",),
}

# Superset schema for reading the master columns from any site's patient file.
ANY_SITE_SCHEMA = make_struct_type(
    **{
        alias: STRING
        for name in ("patient_id", *DETAIL_COLUMNS)
        for alias in (name, *SITE_COLUMN_ALIASES[name])
    },
    name=make_struct_type(given=STRING, family=STRING),
)

_GENDER_ABBREVIATIONS = {"f": "female", "m": "male"}


def is_patient_dataset(name: str) -> bool:
    """Identify a patient dataset by its name, so that new sites need no configuration."""
    return PATIENT_MARKER in name


def infer_site(dataset: Column) -> Column:
    """Return the first known site contained in the dataset name, or ``unknown``."""
    return coalesce(
        *(when(dataset.contains(site), site) for site in SITES), lit(UNKNOWN)
    )


def coalesce_site_column(df: DataFrame, name: str) -> Column:
    """Coalesce a master column and its site aliases as a string, defaulting to ``unknown``."""
    source_columns = [
        alias for alias in (name, *SITE_COLUMN_ALIASES[name]) if alias in df.columns
    ]
    exprs = [f"nullif(string({alias}), '{UNKNOWN}')" for alias in source_columns[:-1]]
    exprs += [f"string({alias})" for alias in source_columns[-1:]]
    return expr(f"coalesce({', '.join([*exprs, repr(UNKNOWN)])}) AS {name}")


def conform_patients(
    df: DataFrame, dataset: Column, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Map site rows to ``dataset``, the master columns, ``extra_columns`` and ``received_at``."""
    flat_df = standardize(df)
    return flat_df.select(
        dataset.alias("dataset"),
        *(
            coalesce_site_column(flat_df, name)
            for name in ("patient_id", *DETAIL_COLUMNS)
        ),
        infer_site(dataset).alias("site"),
        *(coalesce_site_column(flat_df, name) for name in extra_columns),
        coerce_column(flat_df, "received_at", TIMESTAMP_NTZ).alias("received_at"),
    )


def conform_patient_records(df: DataFrame, dataset: Column) -> DataFrame:
    """Apply :func:`conform_patients` to ``ANY_SITE_SCHEMA`` rows with nested or flat names."""
    name_columns = {
        "name_given": coalesce("name_given", "name.given"),
        "name_family": coalesce("name_family", "name.family"),
    }
    return conform_patients(df.withColumns(name_columns).drop("name"), dataset)


def registrations(
    datasets: Mapping[str, DataFrame], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Conform and union all patient datasets in ``datasets``, keeping duplicates."""
    return union_by_name(
        conform_patients(df, lit(name), extra_columns)
        for name, df in datasets.items()
        if is_patient_dataset(name)
    )


def registration_rank() -> Column:
    """Return the deduplication sort key: dataset name, arrival time, then content, ascending."""
    return nulls_last_sort_key("dataset", "received_at", struct(*DETAIL_COLUMNS))


def deduplicate_registrations(registrations_df: DataFrame) -> DataFrame:
    """Keep the first-ranked registration per patient ID, without merging fields across rows."""
    return first_per_key(registrations_df, ["patient_id"], registration_rank())


def unify_patients(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Build the patient master with one row per exact ID. Missing IDs collapse into ``unknown``.

    Source values are preserved; in particular, genders are not harmonised.
    """
    return deduplicate_registrations(registrations(datasets)).select(*MASTER_COLUMNS)


def with_age(patients_df: DataFrame, year: int = AGE_REFERENCE_YEAR) -> DataFrame:
    """Add an ``age`` column, which is null where the birth date cannot be parsed."""
    return patients_df.withColumn("age", age("birth_date", year))


def patient_summary(
    patients_df: DataFrame, year: int = AGE_REFERENCE_YEAR
) -> DataFrame:
    """Return mean, min and max age and patient counts by gender and by site, in long format."""
    counts_df = checkpoint(
        with_age(patients_df, year).groupBy("gender", "site", "age").count()
    )
    known_age_count = when(col("age").isNotNull(), col("count"))
    age_stats_df = counts_df.agg(
        lit("age").alias("category"),
        (F.sum(col("age") * known_age_count) / F.sum(known_age_count)).alias(
            "age_mean"
        ),
        F.min("age").cast("double").alias("age_min"),
        F.max("age").cast("double").alias("age_max"),
    ).unpivot("category", None, "summary_type", "value")
    distribution_dfs = (
        counts_df.groupBy(col(column).alias("category")).agg(
            lit(summary_type).alias("summary_type"),
            F.sum("count").cast("double").alias("value"),
        )
        for summary_type, column in (
            ("gender_split", "gender"),
            ("site_distribution", "site"),
        )
    )
    return union_by_name([age_stats_df, *distribution_dfs]).select(
        "summary_type", "category", "value"
    )


def site_conflicts(registrations_df: DataFrame) -> DataFrame:
    """Return the fields that differ between the two sites' first-ranked records for a patient.

    Ignores missing values and differences in case, padding, date format or gender abbreviation.
    """

    def select_site_record(site: str) -> Column:
        rank = when(col("site") == site, registration_rank())
        return min_by(struct(*DETAIL_COLUMNS), rank).alias(site)

    def build_conflict(field: str) -> Column:
        values = (col(site)[field].alias(f"{site}_value") for site in SITES)
        left, right = (_normalize_field(field, col(site)[field]) for site in SITES)
        return when(left != right, struct(lit(field).alias("field_name"), *values))

    return (
        registrations_df.filter(col("patient_id") != UNKNOWN)
        .groupBy("patient_id")
        .agg(*map(select_site_record, SITES))
        .dropna(subset=list(SITES))
        .select("patient_id", inline(array(*map(build_conflict, DETAIL_COLUMNS))))
        .filter(col("field_name").isNotNull())
    )


def _normalize_field(field: str, text: Column) -> Column:
    if field == "birth_date":
        return parse_date(text)
    value = informative(text)
    if field == "gender":
        expansions = (
            when(value == abbr, gender)
            for abbr, gender in _GENDER_ABBREVIATIONS.items()
        )
        return coalesce(*expansions, value)
    return value

"""High-risk cohort selection and analyses comparing pathogenic variant carriers with non-carriers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    map_from_entries,
    product,
    sha2,
    sort_array,
    struct,
    when,
    year,
    zeroifnull,
)

from wardlake.functions.clinical import age_band
from wardlake.functions.parsing import parse_date
from wardlake.functions.text import UNKNOWN, or_unknown
from wardlake.operators.diagnoses import aggregate_patient_chapters
from wardlake.operators.labs import (
    HBA1C,
    HBA1C_THRESHOLD,
    filter_dated_numeric_readings,
    select_test,
)
from wardlake.operators.patients import with_age
from wardlake.scaling.frames import union_by_name
from wardlake.scaling.ordering import with_position
from wardlake.scaling.scratch import checkpoint


def build_membership_flags(**groups: DataFrame) -> DataFrame:
    """Return one row per ``patient_id`` in any group, with a flag named after each group.

    Replaces several joins with a single shuffle of ids that are deduplicated map-side.
    """
    memberships = union_by_name(
        df.select("patient_id", lit(index).alias("group"))
        for index, df in enumerate(groups.values())
    )
    flags = (
        bool_or(col("group") == index).alias(name) for index, name in enumerate(groups)
    )
    return memberships.groupBy("patient_id").agg(*flags)


def high_risk_patients(
    measurements: DataFrame,
    retained_variants: DataFrame,
    threshold: float = HBA1C_THRESHOLD,
) -> DataFrame:
    """Return patient ids with any HbA1c above ``threshold`` and any retained variant.

    Ids missing from the patient master are included.
    """
    reason = (
        f"HbA1c above {threshold} and pathogenic/likely pathogenic genomics variant"
    )
    return (
        build_membership_flags(
            raised=select_test(measurements, HBA1C, threshold),
            carrier=retained_variants,
        )
        .filter(col("raised") & col("carrier") & col("patient_id").isNotNull())
        .select("patient_id", lit(reason).alias("risk_reason"))
    )


def high_risk_evidence(
    measurements: DataFrame,
    retained_variants: DataFrame,
    patients: DataFrame,
    threshold: float = HBA1C_THRESHOLD,
) -> DataFrame:
    """Summarise elevated readings, genes and patient master membership for each high-risk id."""
    elevated_summary = (
        select_test(measurements, HBA1C, threshold)
        .groupBy("patient_id")
        .agg(
            count("*").alias("raised_count"),
            F.max("test_value").alias("max_hba1c"),
            F.min("collected_at").alias("first_raised_at"),
            F.max("collected_at").alias("last_raised_at"),
        )
    )
    variant_summary = retained_variants.groupBy("patient_id").agg(
        count("*").alias("variant_count"),
        array_join(sort_array(collect_set("gene")), ",").alias("genes"),
    )
    return with_membership(
        elevated_summary.join(variant_summary, "patient_id"), patients, "in_master"
    )


def with_membership(df: DataFrame, group: DataFrame, flag_column: str) -> DataFrame:
    """Add ``flag_column``, true if the id occurs in ``group``. ``df`` has one row per patient."""
    members = group.groupBy("patient_id").agg(lit(True).alias(flag_column))
    return df.join(members, "patient_id", "left").fillna({flag_column: False})


def summarize_risk_by_demographics(patients: DataFrame, cohort: DataFrame) -> DataFrame:
    """Compute the cohort's share of the patient master by site, gender and age band.

    A null grouping column marks a subtotal.
    """
    return (
        with_membership(with_age(patients), cohort, "high_risk")
        .withColumn("age_band", or_unknown(age_band("age")))
        # Pre-aggregate to the finest grain, because the cube expands its input eightfold.
        .groupBy("site", "gender", "age_band")
        .agg(count("*").alias("patients"), count_if("high_risk").alias("cases"))
        .cube("site", "gender", "age_band")
        .agg(
            F.sum("patients").alias("patient_count"),
            F.sum("cases").alias("high_risk_count"),
        )
        .withColumn("high_risk_rate", col("high_risk_count") / col("patient_count"))
    )


def match_controls(patients: DataFrame, cohort: DataFrame) -> DataFrame:
    """Match each case to a control with the same site, gender and birth year, if one is available.

    Cases and controls are each sorted by the SHA-256 of their id and paired by position, giving
    reproducible, pseudorandom sampling without replacement.
    """
    stratum_columns = ["site", "gender", "birth_year"]
    eligible_patients = checkpoint(
        with_membership(
            patients.filter(col("patient_id") != UNKNOWN), cohort, "is_case"
        )
        .withColumn("birth_year", year(parse_date("birth_date")))
        .select(
            "patient_id",
            "is_case",
            *stratum_columns,
            sha2("patient_id", 256).alias("lot"),
        )
    ).dropna(subset="birth_year")
    is_case = col("is_case")
    patient_id = col("patient_id")
    return (
        with_position(eligible_patients, [*stratum_columns, "is_case"], ["lot"])
        .groupBy(*stratum_columns, "preceding")
        .agg(
            F.max(when(is_case, patient_id)).alias("case_id"),
            F.max(when(~is_case, patient_id)).alias("control_id"),
        )
        .filter(col("case_id").isNotNull())
        .select("case_id", "control_id", *stratum_columns)
    )


def estimate_time_to_control(
    measurements: DataFrame,
    retained_variants: DataFrame,
    threshold: float = HBA1C_THRESHOLD,
) -> DataFrame:
    """Estimate Kaplan-Meier curves of time to HbA1c control for carriers and non-carriers.

    Follow-up starts on the day of a patient's first elevated reading and ends on the first later
    day with a value at or below ``threshold``, or is censored on their last reading day. Both
    windows operate on day-level aggregates rather than individual readings.
    """
    daily_readings = (
        filter_dated_numeric_readings(select_test(measurements, HBA1C))
        .groupBy("patient_id", "day")
        .agg(F.min("test_value").alias("lowest"), F.max("test_value").alias("highest"))
    )
    day = col("day")
    entry_day = F.min(when(col("highest") > threshold, day)).over(
        Window.partitionBy("patient_id")
    )
    control_day = F.min(when((day > col("entry")) & (col("lowest") <= threshold), day))
    durations = (
        daily_readings.withColumn("entry", entry_day)
        .filter(col("entry").isNotNull())
        .groupBy("patient_id", "entry")
        .agg(
            datediff(coalesce(control_day, F.max(day)), "entry").alias("days"),
            control_day.isNotNull().alias("is_controlled"),
        )
    )
    carrier_window = Window.partitionBy("carrier")
    at_risk = F.sum(col("controlled") + col("censored")).over(
        carrier_window.orderBy(desc("days"))
    )
    conditional_survival = 1 - col("controlled") / col("at_risk")
    return (
        with_membership(durations, retained_variants, "carrier")
        .groupBy("carrier", "days")
        .agg(
            count_if("is_controlled").alias("controlled"),
            count_if(~col("is_controlled")).alias("censored"),
        )
        .select("carrier", "days", at_risk.alias("at_risk"), "controlled", "censored")
        .withColumn(
            "still_raised",
            product(conditional_survival).over(carrier_window.orderBy("days")),
        )
    )


def compute_gene_chapter_association(
    variants: DataFrame,
    retained_variants: DataFrame,
    diagnoses: DataFrame,
    chapter_lookup: DataFrame,
) -> DataFrame:
    """Compute a 2x2 contingency table and odds ratio per gene and chapter for sequenced patients.

    Only carriers with a diagnosis in the chapter are counted directly; the other three cells are
    derived from the marginal totals. Adding 0.5 to every cell (Haldane-Anscombe correction) keeps
    the odds ratio finite when a cell is zero.
    """
    sequenced_patients = (
        variants.filter(col("patient_id") != UNKNOWN).select("patient_id").distinct()
    )
    chapters = aggregate_patient_chapters(diagnoses, chapter_lookup)
    population = checkpoint(sequenced_patients.join(chapters, "patient_id", "left"))
    carriers = (
        retained_variants.select("patient_id", "gene")
        .distinct()
        .join(population, "patient_id")
    )

    def count_patients_by_chapter(patients: DataFrame, *group_keys: str) -> DataFrame:
        """Build a map of patient counts by chapter, with the total under ``unknown``.

        The map's size is bounded by the lookup table.
        """
        total_bucket = array(lit(UNKNOWN))
        chapter = explode(
            coalesce(concat("chapters", total_bucket), total_bucket)
        ).alias("chapter")
        counts = (
            patients.select(*group_keys, chapter)
            .groupBy(*group_keys, "chapter")
            .count()
        )
        entries = collect_list(struct("chapter", "count"))
        return counts.groupBy(*group_keys).agg(
            map_from_entries(entries).alias("counts")
        )

    diagnosed_carrier_count = zeroifnull(col("counts")[col("chapter")])
    non_carrier_count = col("overall")[UNKNOWN] - col("counts")[UNKNOWN]
    contingency_cells = {
        "carriers_with": diagnosed_carrier_count,
        "carriers_without": col("counts")[UNKNOWN] - diagnosed_carrier_count,
        "others_with": col("diagnosed") - diagnosed_carrier_count,
        "others_without": non_carrier_count
        - (col("diagnosed") - diagnosed_carrier_count),
    }
    a, b, c, d = (col(name) + 0.5 for name in contingency_cells)
    return (
        count_patients_by_chapter(carriers, "gene")
        .withColumn("overall", count_patients_by_chapter(population).scalar())
        .select("*", explode("overall").alias("chapter", "diagnosed"))
        .filter(col("chapter") != UNKNOWN)
        .select(
            "gene",
            "chapter",
            *(cell.alias(name) for name, cell in contingency_cells.items()),
        )
        .withColumn("odds_ratio", a * d / (b * c))
    )

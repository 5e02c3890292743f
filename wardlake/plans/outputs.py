"""Output table definitions: the location, dependencies and transformation of each table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame

from wardlake.functions.parsing import normalize_date_format, coerce_column
from wardlake.operators import (
    anomalies,
    charts,
    cleaning,
    cohorts,
    diagnoses,
    genomics,
    labs,
)
from wardlake.operators.patients import (
    is_patient_dataset,
    patient_summary,
    unify_patients,
)
from wardlake.operators.wide import join_events
from wardlake.schemas import (
    DIAGNOSES,
    EVENT_DATASETS,
    LABS,
    MEDICATIONS,
    STRING,
    VARIANTS,
)
from wardlake.storage.lake import CONSUMPTION, REFINED, Lake

# Dependency wildcards that match any patient dataset and any dataset, respectively.
ANY_SITE, ANY_DATASET = "patients", "*"
CHART_FOLDER = "charts/"

# String columns required by reports. A column missing from a feed is filled like a null value.
_REPORT_TEXT_COLUMNS = {
    LABS: ("patient_id", "test_name", "test_value"),
    VARIANTS: ("patient_id", "gene", "clinical_significance"),
    DIAGNOSES: ("patient_id", "icd10_code"),
    MEDICATIONS: ("patient_id", "start_date", "end_date"),
}
_REPORT_DATE_COLUMNS = ("birth_date", "collection_date", "start_date", "end_date")


@dataclass(frozen=True)
class Lookups:
    """Lookup tables for lab limits and ICD-10 chapters (in any supported layout)."""

    limits: DataFrame
    chapters: DataFrame | None


@dataclass(frozen=True)
class Sources:
    """Inputs for building outputs: cleaned datasets, lookups and previously written outputs.

    ``cells`` holds the counts for additional datasets that appear only in the quality metrics.
    """

    counted: Mapping[str, DataFrame]
    lookups: Lookups
    lake: Lake
    date_spellings: Sequence[str] = ()
    cells: DataFrame | None = None

    def has(self, dependency: str) -> bool:
        """Return whether a dataset matching the given name or wildcard was loaded."""
        if dependency == ANY_DATASET:
            return bool(self.counted) or (
                self.cells is not None and not self.cells.isEmpty()
            )
        if dependency == ANY_SITE:
            return any(map(is_patient_dataset, self.counted))
        return dependency in self.counted

    def events(self, dataset: str) -> DataFrame:
        """Return the cleaned rows of an event dataset."""
        df = self.counted[dataset].drop(
            cleaning.ROW_COUNT_COLUMN, cleaning.NULL_COUNT_COLUMN
        )
        df = cleaning.alias_patient_key(df)
        string_columns = {
            name: coerce_column(df, name, STRING)
            for name in _REPORT_TEXT_COLUMNS[dataset]
        }
        return cleaning.fill_unknown(df.withColumns(string_columns))

    def stored(self, output: "Output") -> DataFrame:
        """Read an output written by an upstream stage."""
        return self.lake.read(output.zone, output.table)

    def dated(self, df: DataFrame) -> DataFrame:
        """Normalize report dates from the build's additional formats to the standard format."""
        date_columns = [
            name
            for name, dtype in df.dtypes
            if name in _REPORT_DATE_COLUMNS and dtype == "string"
        ]
        return df.withColumns(
            {
                name: normalize_date_format(name, self.date_spellings)
                for name in date_columns
            }
        )

    def reported(self, output: "Output") -> DataFrame:
        """Read an upstream output and normalize its dates for reporting."""
        return self.dated(self.stored(output))


@dataclass(frozen=True)
class Output:
    """Definition of an output table in the lake."""

    zone: str
    table: str
    needs: tuple[str, ...]
    derive: Callable[[Sources], DataFrame]
    partition_by: str | None = None
    repetitive: bool = False

    def store(
        self,
        lake: Lake,
        df: DataFrame,
        built_from: str | None = None,
        rescan: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table."""
        return lake.write(
            self.zone,
            self.table,
            df,
            self.partition_by,
            built_from,
            rescan,
            self.repetitive,
        )


def _wide_table(sources: Sources) -> DataFrame:
    events = {
        name: sources.events(name) for name in EVENT_DATASETS if sources.has(name)
    }
    return join_events(sources.stored(PATIENTS), events, packed=True)


def _get_readings(sources: Sources) -> DataFrame:
    return labs.readings(sources.reported(LAB_RESULTS))


def _high_risk(sources: Sources) -> DataFrame:
    cohort_df = cohorts.high_risk_patients(
        _get_readings(sources), sources.stored(GENOMICS)
    )
    return cohort_df.sort("patient_id")


def _anomalies(sources: Sources) -> DataFrame:
    return anomalies.anomaly_flags(
        sources.reported(PATIENTS),
        _get_readings(sources),
        sources.dated(sources.events(MEDICATIONS)),
        sources.stored(GENOMICS),
        sources.lookups.limits,
    )


def _make_chart_output(chart_fn: Callable[..., DataFrame], *tables: Output) -> Output:
    dependencies = tuple(dependency for table in tables for dependency in table.needs)
    name = CHART_FOLDER + chart_fn.__name__
    return Output(
        CONSUMPTION,
        name,
        dependencies,
        lambda sources: chart_fn(*map(sources.reported, tables)),
    )


PATIENTS = Output(REFINED, "patients", (ANY_SITE,), lambda s: unify_patients(s.counted))
GENOMICS = Output(
    REFINED,
    "genomics_filtered",
    (VARIANTS,),
    lambda s: genomics.filter_genomics(s.events(VARIANTS)),
)
LAB_RESULTS = Output(
    REFINED,
    "lab_results",
    (LABS,),
    lambda s: labs.refine_labs(s.events(LABS)),
    "test_name",
)
WIDE_TABLE = Output(REFINED, "final_dataset", (ANY_SITE,), _wide_table, repetitive=True)
PATIENT_SUMMARY = Output(
    CONSUMPTION,
    "patient_summary",
    (ANY_SITE,),
    lambda s: patient_summary(s.reported(PATIENTS)),
)
LAB_STATISTICS = Output(
    CONSUMPTION,
    "lab_statistics",
    (LABS,),
    lambda s: labs.lab_statistics(_get_readings(s), s.lookups.limits),
)
DIAGNOSIS_FREQUENCY = Output(
    CONSUMPTION,
    "diagnosis_frequency",
    (DIAGNOSES,),
    lambda s: diagnoses.diagnosis_frequency(s.events(DIAGNOSES), s.lookups.chapters),
)
VARIANT_HOTSPOTS = Output(
    CONSUMPTION,
    "variant_hotspots",
    (VARIANTS,),
    lambda s: genomics.variant_hotspots(s.stored(GENOMICS)),
)
HIGH_RISK = Output(CONSUMPTION, "high_risk_patients", (LABS, VARIANTS), _high_risk)
ANOMALY_FLAGS = Output(
    CONSUMPTION, "anomaly_flags", (ANY_SITE, LABS, VARIANTS, MEDICATIONS), _anomalies
)
QUALITY_METRICS = Output(
    CONSUMPTION,
    "data_quality_metrics",
    (ANY_DATASET,),
    lambda s: cleaning.compute_quality_metrics(s.counted, s.cells),
)

CORE_TABLES = (PATIENTS, GENOMICS, LAB_RESULTS)
# Groups run concurrently after the core tables. An output may read earlier ones in its group.
PARALLEL_OUTPUT_GROUPS = (
    (WIDE_TABLE,),
    (LAB_STATISTICS,),
    (ANOMALY_FLAGS, _make_chart_output(charts.lab_histograms, LAB_RESULTS)),
    (
        PATIENT_SUMMARY,
        _make_chart_output(charts.age_histogram, PATIENTS),
        _make_chart_output(charts.gender_split, PATIENTS),
    ),
    (
        DIAGNOSIS_FREQUENCY,
        _make_chart_output(charts.diagnosis_ranking, DIAGNOSIS_FREQUENCY),
    ),
    (VARIANT_HOTSPOTS, _make_chart_output(charts.variant_scatter, GENOMICS)),
    (HIGH_RISK, _make_chart_output(charts.risk_cohort_summary, PATIENTS, HIGH_RISK)),
    (QUALITY_METRICS, _make_chart_output(charts.quality_overview, QUALITY_METRICS)),
)

OUTPUTS = {
    output.table: output for output in chain(CORE_TABLES, *PARALLEL_OUTPUT_GROUPS)
}
TABLES = tuple(
    output for name, output in OUTPUTS.items() if not name.startswith(CHART_FOLDER)
)

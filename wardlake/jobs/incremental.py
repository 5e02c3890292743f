"""Jobs that backfill incrementally maintained tables in batches by arrival time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlake.jobs.inputs import Inputs
from wardlake.plans.file_ingest import IncrementalFileLoader
from wardlake.plans.merges import CurrentLabResults, PatientMaster, with_merge_action
from wardlake.plans.monthly_report import MonthlyLabReport
from wardlake.schemas import LABS, PATIENT_DATASETS
from wardlake.sources.files import infer_file_format, filter_top_level_files
from wardlake.storage.lake import Lake

# Half-open date range [start, end). None leaves that side unbounded.
Period = tuple[str | None, str | None]

# Default load batches. Lab results load out of order: the latest batch precedes the prior year's.
REGISTRATION_BATCHES = (
    (None, "2025-01-01"),
    ("2025-01-01", "2025-07-01"),
    ("2025-07-01", None),
)
CORRECTION_BATCHES = (
    (None, "2024-01-01"),
    ("2025-01-01", None),
    ("2024-01-01", "2025-01-01"),
)


def incremental_file_ingest(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoff: str = "2025-01-01",
) -> DataFrame:
    """Ingest files delivered before a cutoff, then any new files, and return the ingest ledger."""
    files_df = filter_top_level_files(Inputs(spark, data_dir).landing).filter(
        infer_file_format().isNotNull()
    )
    loader = IncrementalFileLoader(Lake(spark, lake_root), "ingested")
    loader.run(_filter_by_period(files_df, (None, cutoff), "modified_at"), run_no=1)
    loader.run(files_df, run_no=2)
    return loader.ledger().select(
        "file_path", "dataset", "run_no", "status", "rows_added"
    )


def upsert_patient_master(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batches: Sequence[Period] = REGISTRATION_BATCHES,
) -> DataFrame:
    """Upsert registrations into the patient master and report changes since the first batch."""
    site_dfs = Inputs(spark, data_dir).raw_tables(PATIENT_DATASETS)
    master = PatientMaster(Lake(spark, lake_root))
    initial_batch, *later_batches = (
        {name: _filter_by_period(site_dfs[name], period) for name in site_dfs}
        for period in batches
    )
    master.merge(initial_batch)
    baseline_df = master.read()
    for batch in later_batches:
        master.merge(batch)
    return with_merge_action(master.read(), baseline_df)


def merge_lab_corrections(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batches: Sequence[Period] = CORRECTION_BATCHES,
) -> DataFrame:
    """Upsert lab results into a stored table, replacing earlier versions with their corrections."""
    labs_df = Inputs(spark, data_dir).events(LABS, keep_repeats=True)
    current_results = CurrentLabResults(Lake(spark, lake_root))
    for period in batches:
        current_results.merge(_filter_by_period(labs_df, period))
    return current_results.read()


def refresh_monthly_lab_report(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoff: str = "2025-10-01",
) -> DataFrame:
    """Write the monthly lab report as of a cutoff, then recompute months affected by later rows."""
    data = Inputs(spark, data_dir)
    labs_df = data.events(LABS, keep_repeats=True)
    report = MonthlyLabReport(Lake(spark, lake_root), data.limits)
    report.refresh(_filter_by_period(labs_df, (None, cutoff)), run=f"before {cutoff}")
    report.refresh(_filter_by_period(labs_df, (cutoff, None)), run=f"from {cutoff}")
    is_refreshed = col("refreshed_by") == f"from {cutoff}"
    return report.read().withColumn("refreshed", is_refreshed).drop("refreshed_by")


def _filter_by_period(
    rows: DataFrame, period: Period, timestamp_col: str = "received_at"
) -> DataFrame:
    start, end = period
    if start:
        rows = rows.filter(col(timestamp_col) >= lit(start).cast("timestamp_ntz"))
    if end:
        rows = rows.filter(col(timestamp_col) < lit(end).cast("timestamp_ntz"))
    return rows

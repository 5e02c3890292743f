"""Jobs that backfill a live table by replaying stored rows through its streaming query."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs.inputs import Inputs
from wardlake.schemas import (
    DATASET_SCHEMAS,
    LABS,
    LANDING_FILE_SCHEMA,
    LANDING_FILES,
    VARIANTS,
)
from wardlake.sources.deliveries import log_rejected_files
from wardlake.storage.lake import OPERATIONS, Lake
from wardlake.streaming import tables
from wardlake.streaming.backfill import Replay, backfill
from wardlake.streaming.episodes import live_episodes
from wardlake.streaming.feeds import watch_folder
from wardlake.streaming.sinks import LiveTable


def stream_refine_labs(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream cleaned lab results to the partitioned table, deduplicating across micro-batches."""
    return _backfill_live_table(
        tables.refined_labs, Inputs(spark, data_dir), Lake(spark, lake_root), LABS
    )


def stream_critical_lab_alerts(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Emit one alert per critical lab result as soon as it arrives."""
    data = Inputs(spark, data_dir)
    return _backfill_live_table(
        tables.critical_alerts, data, Lake(spark, lake_root), LABS, limits=data.limits
    )


def stream_feed_quality(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Count the lab feed's missing IDs, invalid values and late results per day and site."""
    return _backfill_live_table(
        tables.lab_feed_quality, Inputs(spark, data_dir), Lake(spark, lake_root), LABS
    )


def stream_lab_trends(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain per-patient HbA1c and creatinine trends, handling out-of-order readings."""
    return _backfill_live_table(
        tables.lab_trends, Inputs(spark, data_dir), Lake(spark, lake_root), LABS
    )


def stream_testing_episodes(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Sessionize incoming readings into testing episodes; a late reading can merge episodes."""
    return _backfill_live_table(
        live_episodes, Inputs(spark, data_dir), Lake(spark, lake_root), LABS
    )


def stream_high_risk_patients(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Add patients to the high-risk cohort once they qualify in both the lab and variant feeds."""
    data = Inputs(spark, data_dir)
    return _backfill_live_table(
        tables.high_risk_cohort, data, Lake(spark, lake_root), LABS, VARIANTS
    )


def stream_lab_files(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    watched: str | None = None,
) -> DataFrame:
    """Append each lab CSV file in the landing directory to a typed table exactly once.

    Read from the ``watched`` directory if given; otherwise replay the ``landing_files`` table.
    """
    lake = Lake(spark, lake_root)
    if watched is None:
        stored_df = _backfill_live_table(
            tables.delivered_labs, Inputs(spark, data_dir), lake, LANDING_FILES
        )
    else:
        live_table = tables.delivered_labs(watch_folder(spark, watched), lake)
        live_table.start(availableNow=True).awaitTermination()
        stored_df = live_table.read()
    log_rejected_files(tables.read_rejected_lab_files(lake, watched))
    return stored_df


def _backfill_live_table(
    table_factory: Callable[..., LiveTable],
    data: Inputs,
    lake: Lake,
    *sources: str,
    **lookups: DataFrame,
) -> DataFrame:
    """Backfill a live table by replaying each named source table as a stream."""

    def create_replay(source: str) -> Replay:
        replay_dir = lake.path(OPERATIONS, "replays", table_factory.__name__, source)
        if source == LANDING_FILES:
            return Replay(
                data.landing, LANDING_FILE_SCHEMA, replay_dir, identity="file_path"
            )
        return Replay(data.raw(source), DATASET_SCHEMAS[source], replay_dir)

    replays = [create_replay(source) for source in sources]
    return backfill(
        table_factory(*(replay.feed for replay in replays), lake=lake, **lookups),
        *replays,
    )

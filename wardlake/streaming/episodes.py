"""Incrementally sessionize out-of-order readings into testing episodes.

Spark's session windows need a watermark, and so would drop a late reading that connects two
episodes. Instead, each micro-batch recomputes the stored episodes that its readings may affect.

All readings are retained, sorted by time. A batch scans only the months around its own readings,
shuffles only the stored rows of its own patients, and writes only the episodes that changed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    make_dt_interval,
    struct,
    trunc,
    zeroifnull,
)

from wardlake.operators.cleaning import prepare_events
from wardlake.operators.labs import EPISODE_GAP_HOURS, sessionize_readings, readings
from wardlake.scaling.frames import filter_without_pushdown
from wardlake.scaling.joins import can_broadcast, find_skewed_keys
from wardlake.scaling.scratch import checkpoint, stage
from wardlake.schemas import STRING, TIMESTAMP_NTZ, LONG, make_struct_type
from wardlake.storage.batches import BatchLog, KeyedTable
from wardlake.storage.lake import CONSUMPTION, REFINED, Lake
from wardlake.streaming.sinks import LiveTable

_TABLE_NAME = "testing_episodes"
_MAX_MONTHLY_RANGES = 24
_READING_SCHEMA = make_struct_type(
    patient_id=STRING, record_id=LONG, collected_at=TIMESTAMP_NTZ
)
_EPISODE_SCHEMA = make_struct_type(
    patient_id=STRING,
    episode_start=TIMESTAMP_NTZ,
    episode_end=TIMESTAMP_NTZ,
    reading_count=LONG,
)


def live_episodes(
    feed: DataFrame, lake: Lake, gap_hours: int = EPISODE_GAP_HOURS
) -> LiveTable:
    """Build a live table of every patient's testing episodes, including open ones."""
    history = BatchLog(lake.path(REFINED, "testing_moments"), _READING_SCHEMA)
    episodes = KeyedTable(
        lake.path(CONSUMPTION, _TABLE_NAME),
        _EPISODE_SCHEMA,
        ["patient_id", "episode_start"],
    )

    def process_batch(moments: DataFrame, batch_id: int) -> None:
        if batch_id <= episodes.last_batch():
            return
        batch_ranges = stage(
            _compute_patient_time_ranges(
                history.append(_sort_by_time(moments.distinct()), batch_id)
            )
        )
        history.merge_up_to(batch_id, _sort_by_time)
        patient_ids = (
            batch_ranges.select("patient_id") if can_broadcast(batch_ranges) else None
        )
        affected_episodes, time_ranges = _find_affected_episodes(
            batch_ranges, episodes.read(patient_ids), gap_hours
        )
        candidate_readings = history.read().filter(_build_month_filter(time_ranges))
        changes = stage(
            _changes(
                affected_episodes,
                _recompute_episodes(candidate_readings, time_ranges, gap_hours),
            )
        )
        is_deleted = isnull("episode_end")
        episodes.upsert(
            changes.filter(~is_deleted), batch_id, removed=changes.filter(is_deleted)
        )

    timestamped_readings = filter_without_pushdown(
        readings(prepare_events(feed)), isnotnull("collected_at")
    ).select(_READING_SCHEMA.names)
    return LiveTable(
        lake,
        _TABLE_NAME,
        timestamped_readings.writeStream.foreachBatch(process_batch),
        episodes.read,
    )


def _sort_by_time(moments: DataFrame) -> DataFrame:
    return moments.sortWithinPartitions("collected_at")


def _compute_patient_time_ranges(moments: DataFrame) -> DataFrame:
    return moments.groupBy("patient_id").agg(
        F.min("collected_at").alias("earliest"),
        F.max("collected_at").alias("latest"),
        count("*").alias("arrivals"),
    )


def _build_month_filter(time_ranges: DataFrame) -> Column:
    """Build a Parquet pushdown predicate covering ``time_ranges``, with one range per start month.

    Months before the latest ``_MAX_MONTHLY_RANGES`` are combined into a single range.
    """
    start = F.min("episode_start").cast("string")
    end = F.max("episode_end").cast("string")
    by_month = time_ranges.groupBy(trunc("episode_start", "month")).agg(start, end)
    monthly_ranges = sorted(row[1:] for row in by_month.collect())
    if older_ranges := monthly_ranges[:-_MAX_MONTHLY_RANGES]:
        monthly_ranges[:-_MAX_MONTHLY_RANGES] = [
            (older_ranges[0][0], max(range_end for _, range_end in older_ranges))
        ]
    predicate_template = (
        "collected_at BETWEEN TIMESTAMP_NTZ '{}' AND TIMESTAMP_NTZ '{}'"
    )
    return expr(
        " OR ".join(predicate_template.format(*bounds) for bounds in monthly_ranges)
        or "false"
    )


def _find_affected_episodes(
    batch_ranges: DataFrame, episodes: DataFrame, gap_hours: int
) -> tuple[DataFrame, DataFrame]:
    """Return the episodes that new readings may change, and per-patient time ranges covering both."""
    gap = make_dt_interval(hours=lit(gap_hours))
    within_gap = (col("episode_end") + gap > col("earliest")) & (
        col("episode_start") - gap < col("latest")
    )
    stored_episodes = episodes.withColumnRenamed("patient_id", "owner")
    joined = stage(
        batch_ranges.join(
            stored_episodes, (col("patient_id") == col("owner")) & within_gap, "left"
        )
    )
    time_ranges = joined.groupBy("patient_id").agg(
        F.min(least("episode_start", "earliest")).alias("episode_start"),
        F.max(greatest("episode_end", "latest")).alias("episode_end"),
        (F.max("arrivals") + zeroifnull(F.sum("reading_count"))).alias("readings"),
    )
    return joined.dropna(subset="owner"), stage(time_ranges)


def _recompute_episodes(
    moments: DataFrame, time_ranges: DataFrame, gap_hours: int
) -> DataFrame:
    """Recompute the episodes within each patient's time range.

    The join and all later steps share one shuffle by patient. The few skewed patients with too many
    readings for one task stay in their input partitions and are aggregated in stages.
    """
    skewed_ranges = find_skewed_keys(time_ranges, ["patient_id"], col("readings"))
    skewed_ranges = broadcast(checkpoint(skewed_ranges.select(time_ranges.columns)))
    non_skewed_readings = moments.join(skewed_ranges, "patient_id", "left_anti")
    in_range = col("collected_at").between(col("episode_start"), col("episode_end"))
    if can_broadcast(time_ranges):
        non_skewed_readings = non_skewed_readings.join(
            broadcast(time_ranges), "patient_id"
        ).filter(in_range)
        non_skewed_readings = non_skewed_readings.repartition("patient_id")
    else:
        non_skewed_readings = non_skewed_readings.join(
            time_ranges.hint("shuffle_hash"), "patient_id"
        ).filter(in_range)
    skewed_readings = moments.join(skewed_ranges, "patient_id").filter(in_range)
    return sessionize_readings(non_skewed_readings, gap_hours).union(
        sessionize_readings(skewed_readings, gap_hours)
    )


def _changes(affected_episodes: DataFrame, recomputed_episodes: DataFrame) -> DataFrame:
    """Return new and updated episodes, plus those merged into others with a null ``episode_end``."""
    values = struct("episode_end", "reading_count")
    before = affected_episodes.select(
        "patient_id", "episode_start", values.alias("before")
    )
    joined = recomputed_episodes.join(before, ["patient_id", "episode_start"], "full")
    return joined.filter(~values.eqNullSafe(col("before"))).drop("before")

"""Mix sources by target weight into shuffled shards of fixed-length blocks.

Each source's documents are concatenated and split into blocks with a fixed word count. Each output
shard samples how many blocks it takes from each source. A source's slots are numbered across all
shards and mapped to block ids by a pseudorandom permutation, one per epoch, so no block repeats
before all have been used. The slots are then joined to the blocks.

Only sizes and positions are shuffled until a caller requests the text.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wardlake.llm.rows import (
    WORD_PATTERN,
    fields_to_arrow_schema,
    document_key,
    evaluate_once,
    mix64,
    get_unused_column_name,
    text_or_empty,
    word_count,
)
from wardlake.llm.staging import store
from wardlake.scaling.settings import get_max_splits

MAX_SOURCES = 100_000

_SOURCE_FIELDS = "source_no int, name string, source_size bigint, target double"
_SLOT_FIELDS = "shard bigint, position int, source_no int, epoch int, block bigint"
_SHARDS_PER_TASK = 16
_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class SourceMix:
    """A sampled mix, represented as positions in the input documents.

    ``layout`` has one row per document with its ``offset`` in its source. ``blocks`` has one row
    per ``shard`` and ``position``, with the document spans (``pieces``) that make up the block.
    """

    docs: DataFrame
    layout: DataFrame
    blocks: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's ``size`` and words ``taken``, with its source size and target."""
        taken_df = (
            self._pieces().groupBy("key", "offset").agg(F.sum("length").alias("taken"))
        )
        return self.layout.join(taken_df, ["key", "offset"], "left").select(
            col("key.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, trimmed to the sampled words."""
        key_col = get_unused_column_name(self.docs, "key")
        spans_col = get_unused_column_name(self.docs, "use")
        spans = sort_array(collect_list(struct("start", "length")))
        spans_df = (
            self._pieces()
            .groupBy("key", "offset", "epoch", "size")
            .agg(when(F.sum("length") < col("size"), spans).alias("parts"))
            .select(col("key").alias(key_col), col("parts").alias(spans_col))
        )
        excerpts = evaluate_once(
            _words_with_whitespace(),
            lambda words: transform(spans_col, lambda span: _slice_words(words, span)),
        )
        text = when(isnull(spans_col), col("text")).otherwise(array_join(excerpts, ""))
        deduplicated_df = self.docs.withColumn(
            key_col, _source_document_key()
        ).dropDuplicates([key_col])
        return (
            deduplicated_df.join(spans_df, key_col)
            .withColumn("text", text)
            .drop(key_col, spans_col)
        )

    def shards(self) -> DataFrame:
        """Return the ``text`` and ``source`` of the block at each ``shard`` and ``position``."""
        texts_df = self.docs.select(
            _source_document_key().alias("key"), "source", "text"
        ).dropDuplicates(["key"])
        span = struct("shard", "position", "start", "length")
        spans_df = (
            self._pieces()
            .groupBy("key", "offset")
            .agg(collect_list(span).alias("parts"))
        )

        def add_span_text(words: Column) -> Column:
            return transform(
                "parts", lambda span: span.withField("text", _slice_words(words, span))
            )

        ordered_texts = sort_array(collect_list(struct("offset", "text")))["text"]
        return (
            texts_df.join(spans_df, "key")
            .select(
                "source",
                "offset",
                inline(evaluate_once(_words_with_whitespace(), add_span_text)),
            )
            .groupBy("shard", "position", "source")
            .agg(array_join(ordered_texts, "\n\n").alias("text"))
        )

    def _pieces(self) -> DataFrame:
        return self.blocks.select("shard", "position", "epoch", inline("pieces"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 256,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> SourceMix:
    """Sample ``total_share`` times the corpus word count, weighted by the ``source`` column.

    ``weights`` maps sources to weights; unlisted sources get weight 0. A sequence is instead cycled
    over the sources in code point order, null last. No source is used more than ``max_epochs``
    times; see :func:`compute_capped_targets`. Each source meets its target to within half a block,
    and the result is deterministic for a given input and ``seed``, regardless of partitioning.

    At most ``MAX_SOURCES`` sources are allowed, and null counts as a source. Null and empty texts
    have size 0 and are never sampled. Duplicate rows are counted once per occurrence.
    """
    spark = docs.sparkSession
    source = col("source").cast("string")
    sizes_df = store(
        docs.select(
            _source_document_key().alias("key"),
            source,
            word_count(text_or_empty()).alias("size"),
        )
    )
    size_by_source = dict(sizes_df.groupBy("source").sum("size").take(MAX_SOURCES + 1))
    if len(size_by_source) > MAX_SOURCES:
        raise ValueError(f"A mix can have at most {MAX_SOURCES} sources.")
    source_names = sorted(size_by_source, key=lambda name: (name is None, name))
    if not isinstance(weights, Mapping):
        weights = dict(zip(source_names, cycle(weights)))
    source_sizes = [size_by_source[name] for name in source_names]
    targets = compute_capped_targets(
        Fraction(str(total_share)) * sum(source_sizes),
        [Fraction(weights.get(name, 0)) for name in source_names],
        [max_epochs * size for size in source_sizes],
    )

    # Build this table from Arrow: Python rows would start a second worker pool on every executor.
    columns = [
        range(len(source_names)),
        source_names,
        source_sizes,
        [*map(float, targets)],
    ]
    sources_df = spark.createDataFrame(
        pa.table(columns, schema=fields_to_arrow_schema(_SOURCE_FIELDS))
    )
    enriched_df = sizes_df.join(
        broadcast(sources_df), source.eqNullSafe(col("name"))
    ).drop("name")
    layout_df = store(_assign_offsets(enriched_df, seed))
    quotas = [
        _compute_slot_quota(target, size, block_words)
        for target, size in zip(targets, source_sizes)
    ]
    slots_df = _slots(spark, quotas, source_sizes, block_words, shard_blocks, seed)
    # Force a sort-merge join: Spark would estimate one slot per task and broadcast the slots.
    blocks_df = slots_df.hint("merge").join(
        _pack_blocks(layout_df, block_words), ["source_no", "block"]
    )
    return SourceMix(docs, layout_df, blocks_df)


def compute_capped_targets(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other sources."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights cannot be negative.")
    targets = [Fraction(0)] * len(caps)
    remaining_weight = sum(weights)
    nonzero_indexes = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indexes, key=lambda i: caps[i] / weights[i]):
        targets[i] = min(Fraction(caps[i]), total * weights[i] / remaining_weight)
        total -= targets[i]
        remaining_weight -= weights[i]
    return targets


def permute_indexes(
    indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` selected by its key.

    A Feistel network permutes the range up to the next power of four, and is reapplied while the
    result is out of range (cycle walking). It needs no lookup table, so any task can resolve any
    slot. An index equal to ``size`` is returned unchanged.
    """
    result = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_widths = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    pending = np.flatnonzero(result < sizes)
    while len(pending):
        half_width = half_widths[pending]
        mask = (np.uint64(1) << half_width) - np.uint64(1)
        left = result[pending] >> half_width
        right = result[pending] & mask
        key = keys[pending]
        for _ in range(_FEISTEL_ROUNDS):
            key = mix64(key + np.uint64(1))
            left, right = right, left ^ mix64(right ^ key) & mask
        result[pending] = left << half_width | right
        pending = pending[result[pending] >= sizes[pending]]
    return result.astype(np.int64)


def _source_document_key() -> Column:
    return document_key(col("source").cast("string"))


def _words_with_whitespace() -> Column:
    """Split the text into words, keeping each word's trailing whitespace."""
    return regexp_extract_all("text", lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0)


def _slice_words(words: Column, span: Column) -> Column:
    return array_join(F.slice(words, span["start"] + 1, span["length"]), "")


def _assign_offsets(sizes_df: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``offset`` within its source, in a pseudorandom order.

    Rows are bucketed by the leading bits of the sort hash, so no window partition holds an
    entire source.
    """
    bucket_bits = get_max_splits(sizes_df.sparkSession).bit_length()
    bucketed_df = sizes_df.withColumn("order", xxhash64(lit(seed), "key")).withColumn(
        "lane", shiftright("order", 64 - bucket_bits)
    )

    def sum_preceding_sizes(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("size").over(running_window) - col("size")

    bucket_keys = ["source_no", "lane"]
    bucket_sizes_df = bucketed_df.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    bucket_offset = sum_preceding_sizes(Window.partitionBy("source_no").orderBy("lane"))
    bucket_offsets_df = bucket_sizes_df.select(*bucket_keys, bucket_offset.alias("at"))
    local_offset = sum_preceding_sizes(
        Window.partitionBy(*bucket_keys).orderBy("order", "key")
    )
    return bucketed_df.join(bucket_offsets_df, bucket_keys).select(
        *sizes_df.columns, (col("at") + local_offset).alias("offset")
    )


def _pack_blocks(layout_df: DataFrame, block_words: int) -> DataFrame:
    """Return one row per source and block, with its document spans in ``pieces``."""
    offset = col("offset")
    end = col("offset") + col("size")
    first_block, last_block = (
        call_function("div", pos, lit(block_words)) for pos in (offset, end - 1)
    )
    start = greatest(offset, col("block") * block_words)
    stop = least(end, (col("block") + 1) * block_words)
    span = struct(
        "offset",
        "key",
        "size",
        (start - offset).cast("int").alias("start"),
        (stop - start).cast("int").alias("length"),
    )
    return (
        layout_df.filter(col("size") > 0)
        .withColumn("block", explode(sequence(first_block, last_block)))
        .groupBy("source_no", "block")
        .agg(sort_array(collect_list(span)).alias("pieces"))
    )


def _compute_slot_quota(target: Fraction, source_size: int, block_words: int) -> int:
    """Return a source's slot count. Its final partial block comes last in every epoch."""
    full_epochs, remainder = divmod(target, source_size) if source_size else (0, 0)
    return full_epochs * math.ceil(Fraction(source_size, block_words)) + round(
        remainder / block_words
    )


def _slots(
    spark: SparkSession,
    quotas: Sequence[int],
    source_sizes: Sequence[int],
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Assign a source, epoch and block to each position of each shard.

    Each task generates a few shards from its own equal share of every quota.
    """
    num_tasks = math.ceil(sum(quotas) / shard_blocks / _SHARDS_PER_TASK)
    shards_per_task = math.ceil(sum(quotas) / shard_blocks / max(num_tasks, 1))
    full_blocks, remainders = np.divmod(np.array(source_sizes, np.int64), block_words)
    schema = fields_to_arrow_schema(_SLOT_FIELDS)

    def generate_task_shards(task_id: int) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, task_id])
        next_slot, end_slot = (
            np.array([quota * i // num_tasks for quota in quotas])
            for i in (task_id, task_id + 1)
        )
        for shard_index in range(shards_per_task):
            counts = _sample_slot_counts(
                rng,
                end_slot - next_slot,
                (end_slot - next_slot).sum() // (shards_per_task - shard_index),
            )
            source_ids = np.repeat(np.arange(len(counts)), counts)
            next_slot += counts
            slots = (
                np.arange(len(source_ids)) + (next_slot - np.cumsum(counts))[source_ids]
            )
            epochs, indexes = np.divmod(
                slots, (full_blocks + (remainders > 0))[source_ids]
            )
            keys = mix64((source_ids << 32 | epochs).astype(np.uint64)) + np.uint64(
                seed
            )
            block_ids = permute_indexes(indexes, full_blocks[source_ids], keys)
            shard_ids = np.full(
                len(source_ids), task_id * shards_per_task + shard_index
            )
            columns = [
                shard_ids,
                rng.permutation(len(source_ids)),
                source_ids,
                epochs,
                block_ids,
            ]
            yield pa.record_batch(columns, schema=schema)

    def generate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task_id in batch["id"].to_pylist():
                yield from generate_task_shards(task_id)

    return spark.range(num_tasks).mapInArrow(generate_shards, _SLOT_FIELDS)


def _sample_slot_counts(
    rng: np.random.Generator, remaining: np.ndarray, num_slots: int
) -> np.ndarray:
    """Sample multinomial counts in proportion to the ``remaining`` quotas, resampling any excess.

    Weighting by the remaining quotas cancels sampling error across shards, so they are met exactly.
    """
    counts = np.zeros_like(remaining)
    while shortfall := num_slots - counts.sum():
        capacity = remaining - counts
        counts += np.minimum(
            rng.multinomial(shortfall, capacity / capacity.sum()), capacity
        )
    return counts

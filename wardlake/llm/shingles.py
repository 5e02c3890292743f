"""Shingle sets and prefix filtering for near-duplicate candidate generation.

When every set is sorted by document frequency, two sets with a Jaccard similarity of ``t`` must
share a shingle within the first ``1 - t`` of both: their *prefixes* (Bayardo et al., "Scaling Up
All Pairs Similarity Search", 2007). Most prefixes contain only shingles unique to one document,
and boilerplate sorts last, so only true candidates remain.

Frequencies are computed over all documents without exploding shingles into rows. Documents are
hash-partitioned into batches (the ``parcel`` column) and shingles into *shards*. Each batch sends
each shard one array of its distinct shingles with their counts, and receives the total counts of
those that occur in multiple documents.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from wardlake.llm.rows import KEY_FIELD, fields_to_arrow_schema, mix64, get_text_bytes

_CHUNK_BYTES = 4 << 20
_COUNT_FIELDS = "parcel int, shard int, slots array<int>, counts array<int>"
_PROFILE_FIELDS = f"{KEY_FIELD}, size bigint, digest binary, shared bigint, prefix array<bigint>, text binary"


def compute_shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct 64-bit hashes of the ``width``-word shingles, ignoring ASCII case.

    A text shorter than ``width`` words has one shingle, and a text without words has none.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n_shingles = max(len(words) - width + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[offset : offset + n_shingles]
        )
    sorted_hashes = np.sort(mix64(shingles))
    return np.delete(
        sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    )


def shingle_profiles(
    texts: DataFrame, corpus_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Compute the shingle set's ``size`` and ``digest`` for each row of ``key`` and ``text``.

    ``shared`` counts the shingles that may also occur in other documents, and ``prefix`` lists
    those within the prefix, rarest first. ``text`` is retained only for documents with a shared
    shingle in their prefix. An empty set has a null digest.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_shards = max(parallelism, math.ceil(corpus_bytes / _CHUNK_BYTES))
    counts_schema = fields_to_arrow_schema(_COUNT_FIELDS)
    profile_schema = fields_to_arrow_schema(_PROFILE_FIELDS)

    def count_shingles(batch: pa.Table) -> pa.Table:
        return pa.table(_count_batch_shingles(batch, width, n_shards), counts_schema)

    def build_profiles(batch: pa.Table, totals: pa.Table) -> pa.Table:
        get_frequencies = _DocumentFrequencies(totals, n_shards)
        profiles = [
            _build_document_profile(text, width, threshold, get_frequencies)
            for text in get_text_bytes(batch)
        ]
        return pa.table([batch["key"], *zip(*profiles)], schema=profile_schema)

    batched_texts = texts.withColumn(
        "parcel", pmod(F.hash("key"), lit(n_shards))
    ).repartition("parcel")
    counts = batched_texts.groupBy("parcel").applyInArrow(count_shingles, _COUNT_FIELDS)
    totals = counts.groupBy("shard").applyInArrow(_sum_shared_counts, _COUNT_FIELDS)
    cogrouped = batched_texts.groupBy("parcel").cogroup(totals.groupBy("parcel"))
    return cogrouped.applyInArrow(build_profiles, _PROFILE_FIELDS)


def _slots(shingles: np.ndarray, n_shards: int) -> np.ndarray:
    """Map shingles to counter slots: the shard in the upper 32 bits, an index in the lower 32.

    Slot collisions overestimate frequencies but never cause a similar pair to be missed.
    """
    shard_ids = (shingles >> np.uint64(32)) % np.uint64(n_shards)
    return (shard_ids << np.uint64(32) | shingles & np.uint64(0xFFFFFFFF)).astype(
        np.int64
    )


def _count_batch_shingles(
    batch: pa.Table, width: int, n_shards: int
) -> dict[str, object]:
    shingles = np.concatenate(
        [compute_shingle_hashes(text, width) for text in get_text_bytes(batch)]
    )
    slots, counts = np.unique(_slots(shingles, n_shards), return_counts=True)
    shard_starts = np.flatnonzero(np.diff(slots >> 32, prepend=-1))
    offsets = np.append(shard_starts, len(slots))
    return {
        "parcel": [batch["parcel"][0].as_py()] * len(shard_starts),
        "shard": slots[shard_starts] >> 32,
        "slots": pa.ListArray.from_arrays(offsets, slots.astype(np.int32)),
        "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
    }


def _sum_shared_counts(shard: pa.Table) -> pa.Table:
    """Replace each row's counts with corpus totals, keeping only slots in multiple documents."""
    slots = _flatten_to_numpy(shard["slots"])
    _, inverse = np.unique(slots, return_inverse=True)
    totals = np.bincount(inverse, _flatten_to_numpy(shard["counts"]))[inverse]
    shared_indices = np.flatnonzero(totals > 1)
    row_ends = np.cumsum(pc.list_value_length(shard["slots"]).to_numpy())
    offsets = np.searchsorted(shared_indices, np.append(0, row_ends))
    counts = np.minimum(totals[shared_indices], np.iinfo(np.int32).max).astype(np.int32)
    return (
        shard.select(["parcel", "shard"])
        .append_column(
            "slots", pa.ListArray.from_arrays(offsets, slots[shared_indices])
        )
        .append_column("counts", pa.ListArray.from_arrays(offsets, counts))
        .filter(np.diff(offsets) > 0)
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


class _DocumentFrequencies:
    """Lookup of corpus-wide document frequencies for the shingles in one batch."""

    def __init__(self, totals: pa.Table, n_shards: int):
        totals = totals.sort_by("shard")
        lengths = pc.list_value_length(totals["slots"]).to_numpy()
        shard_ids = np.repeat(totals["shard"].to_numpy().astype(np.int64), lengths)
        slots = shard_ids << 32 | _flatten_to_numpy(totals["slots"]).astype(np.uint32)
        self._slots = np.append(slots, np.iinfo(np.int64).max)
        self._counts = np.append(_flatten_to_numpy(totals["counts"]), 1)
        self._shards = n_shards

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        slots = _slots(shingles, self._shards)
        indices = np.searchsorted(self._slots, slots)
        return np.where(self._slots[indices] == slots, self._counts[indices], 1)


def _build_document_profile(
    text: bytes, width: int, threshold: Fraction, get_frequencies: _DocumentFrequencies
) -> tuple:
    shingles = compute_shingle_hashes(text, width)
    size = len(shingles)
    if not size:
        return 0, None, 0, None, None
    digest = xxhash.xxh3_128_digest(shingles)
    frequencies = get_frequencies(shingles)
    n_shared = int(np.count_nonzero(frequencies > 1))
    min_overlap = math.ceil(threshold * size)
    if n_shared < min_overlap:
        return size, digest, n_shared, None, None
    prefix_indices = frequencies.argsort(kind="stable")[
        size - n_shared : size - min_overlap + 1
    ]
    return size, digest, n_shared, shingles[prefix_indices].view(np.int64), text

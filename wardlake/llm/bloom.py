"""Bloom filter cascades, built and probed with built-in Spark functions.

The first level encodes the member keys. The second encodes the first level's false positives, the
third encodes the members that pass the second, and so on until no false positives remain. A cascade
is therefore exact over the key universe it was built for, at a few bytes per member (Larisch
et al., "CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers", 2017).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bool_or,
    call_function,
    col,
    explode,
    forall,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    xxhash64,
)

from wardlake.llm.rows import evaluate_once
from wardlake.llm.staging import store

_MIN_HASHES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``words``, in which each key sets ``hashes`` bits."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    def passes(self, key: Column) -> Column:
        """Test membership, with no false negatives and a false positive rate near ``2 ** -hashes``."""
        # A string literal takes one JVM call and is constant-folded into an array before execution.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_bit_set(bit_index: Column) -> Column:
            return getbit(get(words, shiftright(bit_index, 6)), bit_index % 64) == 1

        return forall(
            sequence(lit(1), lit(self.hashes)),
            lambda hash_index: evaluate_once(
                _bit_index(key, self.seed, hash_index, len(self.words)), is_bit_set
            ),
        )


@dataclass(frozen=True)
class BloomFilterCascade:
    """A sequence of Bloom filters for exact membership tests over a fixed key universe."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. Keys outside the universe may return either value."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = 16 << 20
) -> BloomFilterCascade:
    """Build a cascade that separates the keys in ``members_df`` from the rest of ``universe_df``.

    Both DataFrames have a ``key`` column, which may contain duplicates. The cascade's size grows
    with the member count, but only logarithmically with the universe size. Because it is embedded
    in the query plan, a cascade larger than ``max_bytes`` raises ``ValueError``.
    """
    members_df = store(members_df.select("key", lit(True).alias("listed")).distinct())
    candidates_df = members_df.union(universe_df.select("key", lit(False)))
    approx_universe_size = universe_df.select(approx_count_distinct("key")).first()[0]
    counts = {True: members_df.count(), False: approx_universe_size}
    levels: list[BloomFilter] = []
    encode_members = True
    while counts.get(encode_members):
        # Limit the expected false positives to roughly the number of encoded keys.
        num_hashes = max(
            _MIN_HASHES,
            (counts.get(not encode_members, 0) // counts[encode_members]).bit_length(),
        )
        num_words = math.ceil(counts[encode_members] * num_hashes / math.log(2) / 64)
        if 8 * (num_words + sum(len(level.words) for level in levels)) > max_bytes:
            raise ValueError(
                f"The list needs a cascade of more than {max_bytes} bytes."
            )
        keys_df = candidates_df.filter(col("listed") == encode_members)
        levels.append(
            _build_bloom_filter(keys_df, num_words, num_hashes, seed=len(levels))
        )
        positives_df = candidates_df.filter(levels[-1].passes(col("key")))
        candidates_df = store(
            positives_df.groupBy("key").agg(bool_or("listed").alias("listed"))
        )
        counts = dict(candidates_df.groupBy("listed").count().collect())
        encode_members = not encode_members
    return BloomFilterCascade(tuple(levels))


def _bit_index(key: Column, seed: int, hash_index: Column, num_words: int) -> Column:
    return pmod(xxhash64(lit(seed), hash_index, key), lit(64 * num_words))


def _build_bloom_filter(
    keys_df: DataFrame, num_words: int, num_hashes: int, seed: int
) -> BloomFilter:
    bit_index = _bit_index(col("key"), seed, col("nth"), num_words)
    masks_df = keys_df.withColumn(
        "nth", explode(sequence(lit(1), lit(num_hashes)))
    ).select(
        shiftright(bit_index, 6).alias("word"),
        call_function(
            "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
        ).alias("mask"),
    )
    words = dict(masks_df.groupBy("word").agg(bit_or("mask")).collect())
    return BloomFilter(
        tuple(words.get(index, 0) for index in range(num_words)), num_hashes, seed
    )

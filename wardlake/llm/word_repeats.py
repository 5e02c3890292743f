"""Find repeated word sequences of a fixed word count, regardless of their length in bytes.

A *window* is one such sequence. Identical windows have identical anchors (:mod:`.suffixes`), so
anchors are counted first, and only windows with a duplicate anchor are materialised and counted.
"""

import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlake.llm.extension import group_runs_by_document
from wardlake.llm.rows import (
    KEY_FIELD,
    WORD_PATTERN,
    fields_to_arrow_schema,
    split_batches_by_size,
    document_key,
    get_text_bytes,
)
from wardlake.llm.staging import store
from wardlake.llm.suffixes import iter_anchored_runs, get_sort_depth
from wardlake.scaling.joins import broadcast_if_small

_ROW_BATCH_SIZE = 1 << 15


def find_repeated_word_spans(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the ``key`` and the ``start`` and ``end`` byte offsets of each repeated window.

    Windows contain ``window_size`` words and are compared by a 128-bit hash, ignoring whitespace
    between words.
    """
    if window_size < 2:
        raise ValueError("A repeat must be at least two words long.")
    sort_depth = get_sort_depth(window_size)

    def iter_anchor_hashes(text: bytes) -> Iterator[tuple]:
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.split()), np.uint64
        )
        # Encode each word as one byte. Hash collisions only add candidate windows to count.
        word_codes = word_hashes.astype(np.uint8).tobytes()
        for anchor, first, last in iter_anchored_runs(word_codes, window_size):
            yield first, last, xxhash.xxh3_64_intdigest(
                word_codes[anchor : anchor + sort_depth]
            ) >> 1

    def iter_window_hashes(text: bytes, runs: list[list[int]]) -> Iterator[tuple]:
        words = text.split()
        spans = [word.span() for word in re.finditer(WORD_PATTERN.encode(), text)]
        for start in (
            index for first, last in runs for index in range(first, last + 1)
        ):
            digest = xxhash.xxh3_128_digest(
                b" ".join(words[start : start + window_size])
            )
            yield spans[start][0], spans[start + window_size - 1][1], digest

    texts = docs.select(document_key().alias("key"), "text")
    candidate_runs = _filter_duplicate_digests(
        _flat_map_texts(texts, iter_anchor_hashes, "first int, last int, digest bigint")
    )
    candidate_texts = texts.join(
        store(group_runs_by_document(candidate_runs)).hint("shuffle_hash"), "key"
    )
    return _filter_duplicate_digests(
        _flat_map_texts(
            candidate_texts, iter_window_hashes, "start int, end int, digest binary"
        )
    )


def _flat_map_texts(
    texts: DataFrame, generate_rows: Callable[..., Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Flat-map ``generate_rows`` over each text and its extra columns, retaining its ``key``."""
    schema_ddl = f"{KEY_FIELD}, {schema_ddl}"
    arrow_schema = fields_to_arrow_schema(schema_ddl)
    extra_columns = texts.drop("key", "text").columns

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            inputs = zip(
                get_text_bytes(batch),
                *(batch[name].to_pylist() for name in extra_columns),
            )
            rows = (
                (index, *row)
                for index, values in enumerate(inputs)
                for row in generate_rows(*values)
            )
            while chunk := list(islice(rows, _ROW_BATCH_SIZE)):
                source_indices, *columns = zip(*chunk)
                yield pa.record_batch(
                    [batch["key"].take(list(source_indices)), *columns],
                    schema=arrow_schema,
                )

    return texts.mapInArrow(map_batches, schema_ddl)


def _filter_duplicate_digests(df: DataFrame) -> DataFrame:
    """Keep rows whose ``digest`` occurs more than once, then drop that column."""
    df = store(df)
    duplicate_digests = store(
        df.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    return df.join(broadcast_if_small(duplicate_digests), "digest", "left_semi").drop(
        "digest"
    )

"""Exact substring deduplication: remove every long passage that is repeated in a corpus."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from wardlake.llm.extension import (
    merge_runs,
    find_repeated_windows,
    group_runs_by_document,
)
from wardlake.llm.rows import (
    document_key,
    map_batches,
    get_unused_column_name,
    get_text_bytes,
    join_results,
)
from wardlake.llm.staging import store
from wardlake.llm.suffix_index import SuffixIndex
from wardlake.llm.word_repeats import find_repeated_word_spans
from wardlake.scaling.scratch import create_scratch_dir

_RESULT_FIELDS = (
    "n_bytes bigint, removed array<struct<start: int, end: int>>,"
    " kept_bytes binary, kept_text string"
)


def remove_repeats(
    docs: DataFrame,
    window: int = 400,
    batches: int = 3,
    group_spans: int = 1024,
    word_window: int | None = None,
) -> DataFrame:
    """Index a whole corpus in ``batches`` and apply :func:`remove_indexed_repeats` to it.

    Batching limits the shuffle size. The number of batches does not affect the result.
    """
    spark = docs.sparkSession
    index = SuffixIndex(spark, str(create_scratch_dir(spark, "suffixes")), window)
    row_batch_id = pmod(F.hash("doc_id"), lit(batches))
    for batch_id in range(batches):
        index.add(docs.filter(row_batch_id == batch_id))
    return remove_indexed_repeats(docs, index, group_spans, word_window)


def remove_indexed_repeats(
    docs: DataFrame,
    index: SuffixIndex,
    group_spans: int = 1024,
    word_window: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a UTF-8 byte window that also occurs at another position.

    ``docs`` must be all the rows added to ``index``. Every occurrence is removed, including the
    first. Occurrences may overlap or share a document, but never cross document boundaries, and
    are matched against the original input rather than the remaining text. With ``word_window``,
    every repeated sequence of that many words is also removed, even if it is shorter than the byte
    window or differs in whitespace. Adds:

    - ``n_bytes``, the length of the text;
    - ``removed``, the maximal removed spans as byte offsets, end exclusive;
    - ``kept_bytes``, the remaining bytes;
    - ``kept_text``, the remaining text, without partial characters left at span boundaries.

    Null text is treated as empty. Texts shorter than the windows are unchanged, and duplicate rows
    count as repeats. No task compares more than ``group_spans`` matches of one passage.
    """
    window = index.window
    runs_col = get_unused_column_name(docs, "runs")
    runs_df = find_repeated_windows(docs, index.matches(), window, group_spans)
    if word_window is not None:
        # Removal extends one window past a run's last start, so subtract it from the span end.
        word_spans_df = find_repeated_word_spans(docs, word_window)
        runs_df = runs_df.union(
            word_spans_df.select("key", "start", col("end") - window)
        )
    doc_runs_df = group_runs_by_document(runs_df)
    joined_df = join_results(
        docs, document_key(), store(doc_runs_df).withColumnRenamed("runs", runs_col)
    )

    def remove_batch_repeats(batch: pa.RecordBatch) -> Iterable[tuple]:
        texts_with_runs = zip(get_text_bytes(batch), batch[runs_col].to_pylist())
        return zip(
            *(_remove_runs(text, runs or [], window) for text, runs in texts_with_runs)
        )

    return map_batches(joined_df, lambda: remove_batch_repeats, _RESULT_FIELDS).drop(
        runs_col
    )


def _remove_runs(text: bytes, runs: list[list[int]], window: int) -> tuple:
    removed_spans = [(first, last + window) for first, last in merge_runs(runs, window)]
    boundaries = [0, *(offset for span in removed_spans for offset in span), len(text)]
    kept_segments = [
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
    kept_text = "".join(segment.decode(errors="ignore") for segment in kept_segments)
    return len(text), removed_spans, b"".join(kept_segments), kept_text

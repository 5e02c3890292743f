"""Extend suffix index matches to the exact set of repeated windows.

A match means that an anchor's leading bytes occur more than once. Its *span* is the text covered
by all windows of that anchor. Spans are aligned at their anchors and sorted twice, forward and
backward. Two windows are equal if their spans match far enough in both directions. This is derived
from the longest common prefixes (LCP) of adjacent sorted spans, avoiding pairwise comparisons.

Spans are grouped by the bytes that all their windows share, initially the anchor's leading bytes.
An oversized group, such as that of a frequent line, is subdivided by splitting its spans into
spans of fewer windows, which share more bytes. Equal windows always stay in the same group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    isnull,
    octet_length,
    sort_array,
)

from wardlake.llm.rows import (
    fields_to_arrow_schema,
    split_batches_by_size,
    document_key,
    get_text_bytes,
)
from wardlake.llm.staging import store
from wardlake.llm.suffix_index import RUN_COLUMNS, RUN_FIELDS
from wardlake.llm.suffixes import (
    iter_anchored_runs,
    combine_duplicate_segments,
    get_sort_depth,
)
from wardlake.scaling.frames import union_by_name
from wardlake.scaling.joins import broadcast_if_small

# ``lead`` is the offset of the anchor in ``content``.
_SPAN_FIELDS = f"{RUN_FIELDS}, content binary, lead int, group bigint"
_FAN_OUT = 8
_SPAN_BATCH_SIZE = 8192


def find_repeated_windows(
    docs: DataFrame, matches: DataFrame, window: int, max_group_size: int
) -> DataFrame:
    """Return runs of the start offsets of all windows that occur more than once.

    Groups with more than ``max_group_size`` spans are split.
    """
    width = 1
    while width <= window - get_sort_depth(window):
        width *= _FAN_OUT
    spans = _extract_matched_spans(docs, matches, window, width)
    confirmed_runs, spans_to_compare = [], []
    while True:
        spans = store(spans)
        confirmed_runs.append(spans.filter(isnull("group")))
        spans = spans.dropna(subset="group")
        group_sizes = spans.groupBy("group").count()
        oversized_groups = store(
            group_sizes.filter(col("count") > max_group_size).select("group")
        )
        if oversized_groups.isEmpty():
            spans_to_compare.append(spans)
            break
        oversized_groups = broadcast_if_small(oversized_groups)
        spans_to_compare.append(spans.join(oversized_groups, "group", "left_anti"))
        spans = spans.join(oversized_groups, "group", "left_semi")
        if width == 1:
            # Each span is now a single window, so all spans in a group are equal.
            confirmed_runs.append(spans)
            break
        width //= _FAN_OUT
        spans = _narrow_spans(spans, window, width)
    confirmed_runs.append(_compare_spans(union_by_name(spans_to_compare), window))
    return union_by_name(runs.select(*RUN_COLUMNS) for runs in confirmed_runs)


def group_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect the sorted ``runs`` for each ``key``. A document has no more runs than bytes."""
    sorted_runs = sort_array(collect_set(array("first", "last")))
    return runs.groupBy("key").agg(sorted_runs.alias("runs"))


def merge_runs(runs: list[list[int]], max_distance: int) -> list[list[int]]:
    """Merge sorted runs that start at most ``max_distance`` after the previous run ends."""
    merged: list[list[int]] = []
    for first, last in runs:
        if merged and first <= merged[-1][1] + max_distance:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def _extract_matched_spans(
    docs: DataFrame, matches: DataFrame, window: int, width: int
) -> DataFrame:
    schema = fields_to_arrow_schema(_SPAN_FIELDS)

    def iter_spans(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row, (text, runs) in enumerate(
            zip(get_text_bytes(batch), batch["runs"].to_pylist())
        ):
            for start, end in merge_runs(runs, 1):
                segment = text[start : end + window]
                for anchor, first, last in iter_anchored_runs(segment, window):
                    content = segment[first : last + window]
                    yield from _split_span(
                        row, start + first, content, anchor - first, window, width
                    )

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            yield from combine_duplicate_segments(
                iter_spans(batch), batch["key"], schema
            )

    return (
        docs.filter(octet_length("text") >= window)
        .select(document_key().alias("key"), "text")
        .join(group_runs_by_document(matches).hint("shuffle_hash"), "key")
        .mapInArrow(extract_spans, _SPAN_FIELDS)
    )


def _narrow_spans(spans: DataFrame, window: int, width: int) -> DataFrame:
    schema = fields_to_arrow_schema(_SPAN_FIELDS)

    def narrow_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wide_spans = zip(
                *(batch[name].to_pylist() for name in ("first", "content", "lead"))
            )
            subspans = (
                subspan
                for row, span in enumerate(wide_spans)
                for subspan in _split_span(row, *span, window, width)
            )
            yield from combine_duplicate_segments(subspans, batch["key"], schema)

    return spans.mapInArrow(narrow_spans, _SPAN_FIELDS)


def _split_span(
    row: int, first: int, content: bytes, anchor_offset: int, window: int, width: int
) -> Iterator[tuple]:
    """Split a span wherever the anchor's offset in a window crosses a multiple of ``width``."""
    min_offset = anchor_offset + window - len(content)
    max_offset = window - get_sort_depth(window)
    for lower in range(
        anchor_offset - anchor_offset % width, min_offset - width, -width
    ):
        upper = min(lower + width - 1, max_offset)
        shared_bytes = content[anchor_offset - lower : anchor_offset - upper + window]
        start = anchor_offset - min(upper, anchor_offset)
        end = anchor_offset - max(lower, min_offset)
        group_key = xxhash.xxh3_64_intdigest(shared_bytes, lower * window + width) >> 1
        yield row, first + start, first + end, content[
            start : end + window
        ], anchor_offset - start, group_key


def _compare_spans(spans: DataFrame, window: int) -> DataFrame:
    schema = fields_to_arrow_schema(RUN_FIELDS)

    def compare_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches):
            yield from pa.table(_find_repeated_runs(table, window), schema).to_batches()

    sorted_spans = spans.repartition("group").sortWithinPartitions("group")
    return sorted_spans.mapInArrow(compare_spans, RUN_FIELDS)


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted spans into moderately sized tables without splitting any group."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in split_batches_by_size(batches, "content"):
        pending_batches.append(batch)
        if sum(map(len, pending_batches)) >= _SPAN_BATCH_SIZE:
            spans = pa.Table.from_batches(pending_batches)
            group_keys = spans["group"].to_numpy()
            if last_group_start := int(np.searchsorted(group_keys, group_keys[-1])):
                yield spans.slice(0, last_group_start)
                pending_batches = spans.slice(last_group_start).to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _find_repeated_runs(spans: pa.Table, window: int) -> dict[str, object]:
    """Return the runs of windows that occur in at least two spans."""
    max_offset = window - get_sort_depth(window)
    run_starts, run_ends, anchor_offsets = (
        spans[name].to_numpy() for name in ("first", "last", "lead")
    )
    aligned_starts = max_offset - anchor_offsets
    aligned_ends = aligned_starts + run_ends - run_starts
    padded = b"".join(
        (bytes(left_pad) + content).ljust(max_offset + window, b"\0")
        for left_pad, content in zip(
            aligned_starts.tolist(), spans["content"].to_pylist()
        )
    )
    aligned = np.frombuffer(padded, np.uint8).reshape(len(spans), -1)
    forward_rank, forward_lcp = _compute_ranks_and_lcp(aligned[:, max_offset:])
    backward_rank, backward_lcp = _compute_ranks_and_lcp(
        aligned[:, max_offset - 1 :: -1]
    )

    # Row ``start + 1`` flags the spans whose window starting at column ``start`` is repeated.
    is_repeated = np.zeros((max_offset + 3, len(spans)), bool)
    for start in range(max_offset + 1):
        span_indices = np.flatnonzero(
            (aligned_starts <= start) & (start <= aligned_ends)
        )
        forward_ids = np.cumsum(forward_lcp < window - max_offset + start)[
            forward_rank[span_indices]
        ]
        backward_ids = np.cumsum(backward_lcp < max_offset - start)[
            backward_rank[span_indices]
        ]
        window_ids = forward_ids * (len(spans) + 1) + backward_ids
        window_ids, span_indices = np.divmod(
            np.sort(window_ids * len(spans) + span_indices), len(spans)
        )
        duplicates = np.flatnonzero(window_ids[1:] == window_ids[:-1])
        is_repeated[start + 1, span_indices[duplicates]] = is_repeated[
            start + 1, span_indices[duplicates + 1]
        ] = True
    rows, boundaries = np.nonzero((is_repeated[1:] != is_repeated[:-1]).T)
    rows, shift = rows[::2], (run_starts - aligned_starts)[rows[::2]]
    return {
        "key": spans["key"].take(rows),
        "first": shift + boundaries[::2],
        "last": shift + boundaries[1::2] - 1,
    }


def _compute_ranks_and_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's sort rank and, indexed by rank, its LCP length with its predecessor."""
    strings = np.ascontiguousarray(strings)
    order = strings.view(f"S{strings.shape[1]}").ravel().argsort(kind="stable")
    mismatches = strings[order[1:]] != strings[order[:-1]]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1])
    return order.argsort(), np.append(0, lcp)

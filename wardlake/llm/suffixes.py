"""Minimizer sampling for sparse suffix arrays.

A *window* is a substring of the minimum length that counts as a repeat. Its *anchor*, or
minimizer, is the position whose next few bytes have the smallest hash. Identical windows have
their anchors at the same offset, so sorting only the suffixes that start at anchors finds every
repeat (Grabowski and Raniszewski, "Sampling the Suffix Array with Minimizers", 2015).
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

_MAX_SORT_DEPTH = 64
_WINDOW_BATCH_SIZE = 1 << 16
_SEGMENT_BATCH_SIZE = 1 << 15


def get_sort_depth(window: int) -> int:
    """Return the suffix sort key length in bytes: a power of two, at most half the window size."""
    return min(_MAX_SORT_DEPTH, 1 << (window // 2).bit_length() - 1)


def iter_anchored_runs(text: bytes, window: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(anchor, first start, last start)`` runs that cover every window of the text."""
    depth = get_sort_depth(window)
    n_candidates = window - depth + 1
    for offset in range(0, len(text) - window + 1, _WINDOW_BATCH_SIZE):
        chunk = text[offset : offset + _WINDOW_BATCH_SIZE + window - 1]
        hashes = np.frombuffer(chunk, np.uint8).astype(np.uint32)
        for power in range(depth.bit_length() - 1):
            step = 1 << power
            hashes = hashes[:-step] * np.uint32(0x85EBCA6B + 2 * step) + hashes[step:]
        ranks = (hashes * np.uint32(0x9E3779B1)).astype(np.int64) << 31
        ranks |= np.arange(offset, offset + len(ranks))
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            span += step
        run_ends = [*np.flatnonzero(ranks[1:] != ranks[:-1]).tolist(), len(ranks) - 1]
        first = offset
        for anchor, last in zip((ranks[run_ends] & 0x7FFFFFFF).tolist(), run_ends):
            yield anchor, first, offset + last
            first = offset + last + 1


def combine_duplicate_segments(
    segments: Iterable[tuple], keys: pa.Array, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Combine duplicate text segments map-side, before the shuffle.

    A segment is ``(row_index, first, last, content, ...)``: an index into ``keys``, a run of window
    starts and the bytes that represent them. Each chunk emits one segment per distinct content.
    The runs of all segments with duplicated content are also emitted, as rows with null content.
    """
    segments = iter(segments)
    while chunk := list(islice(segments, _SEGMENT_BATCH_SIZE)):
        first_by_content, duplicate_contents, runs = {}, set(), []
        for segment in chunk:
            if first_by_content.setdefault(segment[3], segment) is not segment:
                duplicate_contents.add(segment[3])
        for row_index, first, last, *rest in (
            segment for segment in chunk if segment[3] in duplicate_contents
        ):
            if runs and runs[-1][0] == row_index and runs[-1][2] == first - 1:
                runs[-1][2] = last
            else:
                runs.append([row_index, first, last, *[None] * len(rest)])
        row_indices, *columns = zip(*first_by_content.values(), *runs)
        yield pa.record_batch([keys.take(list(row_indices)), *columns], schema=schema)

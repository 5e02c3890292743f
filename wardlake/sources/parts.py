"""Split large files on record boundaries so that tasks can read them in parallel."""

import io
from collections.abc import Iterator
from math import inf
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit, posexplode_outer, size, when

from wardlake.scaling.settings import get_shuffle_partitions
from wardlake.sources.csv_records import IRREGULAR, parse_csv_records
from wardlake.sources.files import open_file


class Span(NamedTuple):
    """A part's byte or Parquet row group range, plus the header range needed to parse it."""

    head_start: int
    head_end: int
    start: int
    end: int


def explode_file_parts(files_df: DataFrame) -> DataFrame:
    """Explode inspected files into one row per ``part`` and repartition evenly.

    ``span`` is null for files that are not split.
    """
    spans = posexplode_outer(when(size("spans") > 1, col("spans"))).alias(
        "part", "span"
    )
    parts_df = files_df.select("file_path", "file_uri", "file_format", spans)
    return repartition_evenly(parts_df.withColumn("by_column", lit(True)))


def is_split_by_column() -> Column:
    """Return a predicate for inspected files that are split by column rather than by record."""
    is_columnar_json = (col("file_format") == "json") & array_contains(
        "quirks", IRREGULAR
    )
    return is_columnar_json & (size("spans") > 1)


def repartition_evenly(parts_df: DataFrame) -> DataFrame:
    """Repartition round-robin, since these rows look small to Spark but are costly to process."""
    return parts_df.repartition(get_shuffle_partitions(parts_df.sparkSession))


def open_part(file: dict) -> pa.NativeFile:
    """Like :func:`open_file`, but expose a CSV or JSON part as a standalone document."""
    if not file.get("span") or file["file_format"] == "parquet":
        return open_file(file)
    span = Span(*file["span"])
    with open_file(file) as stream:
        header = stream.read_at(span.head_end - span.head_start, span.head_start)
        content = header + stream.read_at(span.end - span.start, span.start)
    if file["file_format"] == "json":
        content = content + b"]" if header == b"[" else b"{" + content + b"}}"
    return pa.BufferReader(content)


def split_csv(
    stream: pa.NativeFile, file: dict, quirks: set, spans: list
) -> Iterator[list[str]]:
    """Yield CSV records, populating ``quirks`` and ``spans`` (about ``part_bytes`` each)."""
    offset, part_bytes = 0, file.get("part_bytes", inf)

    def iter_lines() -> Iterator[str]:
        nonlocal offset
        for line in io.TextIOWrapper(stream, "utf-8", newline="\n"):
            line_start, offset = offset, offset + len(line.encode())
            yield line if line_start else line.removeprefix("\ufeff")

    header_end = start = 0
    for record in parse_csv_records(iter_lines(), quirks):
        if not header_end:
            header_end = start = offset
        elif offset - start >= part_bytes:
            spans.append(Span(0, header_end, start, offset))
            start = offset
        yield record
    if offset > start:
        spans.append(Span(0, header_end, start, offset))


def compute_parquet_spans(parquet_file: pq.ParquetFile, file: dict) -> list[Span]:
    """Group consecutive row groups into spans of about ``part_bytes``."""
    spans, start, span_bytes = [], 0, 0
    for end in range(1, parquet_file.num_row_groups + 1):
        span_bytes += parquet_file.metadata.row_group(end - 1).total_byte_size
        if (
            span_bytes >= file.get("part_bytes", inf)
            or end == parquet_file.num_row_groups
        ):
            spans.append(Span(0, 0, start, end))
            start, span_bytes = end, 0
    return spans


def get_row_groups(file: dict) -> range | None:
    """Return the row group indices of a part, or ``None`` to read the whole file."""
    if not file.get("span"):
        return None
    span = Span(*file["span"])
    return range(span.start, span.end)

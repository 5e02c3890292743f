"""Decode a single delivered file inside a Spark task.

Spark's readers accept or reject individual records, apply one header to many files and require
paths. Deliveries are validated per file, each with its own columns, and may exist only as bytes.
Files are therefore split into columns here with standard parsers; type conversion is left to Spark.
"""

import json
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice, zip_longest
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from wardlake.functions.columns import standard_name
from wardlake.sources.csv_records import IRREGULAR
from wardlake.sources.parts import (
    Span,
    split_csv,
    open_part,
    compute_parquet_spans,
    get_row_groups,
)

# CSV values treated as null, whether quoted or not.
CSV_NULLS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

ROWS_PER_CHUNK = 20_000

# A row count and the column arrays, which may be built lazily.
Chunk = tuple[int, Iterable[pa.Array]]


class MalformedFileError(Exception):
    """Raised when a file cannot be parsed in the format indicated by its extension."""


class FileContents(NamedTuple):
    """A file's schema and data. Parse errors may not be raised until ``chunks`` is consumed.

    ``columns`` pairs each original column name with its type. ``leaves`` lists the leaf columns as
    paths of normalized names. ``stated_rows`` is the row count, if known without further reading.
    ``quirks`` flags features that affect Spark's native reader and ``spans`` locates the file's
    parts; both are complete only after all chunks have been consumed.
    """

    columns: list[tuple[str, str]]
    leaves: list[tuple[str, ...]]
    chunks: Iterable[Chunk]
    stated_rows: int | None = None
    quirks: Collection[str] = ()
    spans: Sequence[Span] = ()


@contextmanager
def opened(file: dict) -> Iterator[FileContents]:
    """Open a file table row according to its ``file_format`` and yield its contents.

    JSON must be an array of records or, if the row sets ``by_column``, may be an object of columns.
    Invalid content raises :class:`MalformedFileError`. Storage and memory errors do not indicate a
    malformed file, so they propagate unchanged and Spark can retry the task.
    """
    openers = {"csv": _open_csv, "json": _open_json, "parquet": _open_parquet}
    with open_part(file) as stream:
        try:
            yield openers[file["file_format"]](stream, file)
        except (ValueError, RecursionError, OSError, pa.ArrowException) as error:
            if (
                isinstance(error, MemoryError)
                or getattr(error, "errno", None) is not None
            ):
                raise
            raise MalformedFileError(f"{type(error).__name__}: {error}") from error


def read_columns(
    file: dict, text_columns: list[str], values: pa.Schema, checked: bool
) -> Iterator[Chunk]:
    """Yield chunks of columns matched by normalized name: ``text_columns`` first, then ``values``.

    A column whose stored type is compatible with its field in ``values`` is returned in that field.
    All others are returned as strings, with nested values as JSON. A malformed file raises before
    any row is yielded, so a multi-chunk file is first read in full unless already ``checked``.
    """
    with opened(file) as contents:
        chunks = iter(contents.chunks)
        if checked:
            yield from (
                _select_columns(contents, chunk, text_columns, values)
                for chunk in chunks
            )
            return
        buffered_chunks = [
            _select_columns(contents, chunk, text_columns, values)
            for chunk in islice(chunks, 1)
        ]
        remaining_count = sum(1 for _ in chunks)
    yield from (
        read_columns(file, text_columns, values, checked=True)
        if remaining_count
        else buffered_chunks
    )


def read_cells(file: dict) -> Iterator[list[tuple[str, str]]]:
    """Yield each record of a valid file as (normalized name, string value) pairs, omitting nulls."""
    with opened(file) as contents:
        names = list({standard_name(name): None for name, _ in contents.columns})
        for chunk in contents.chunks:
            row_count, columns = _select_columns(contents, chunk, names, pa.schema([]))
            for _, *values in zip(
                range(row_count), *(column.to_pylist() for column in columns)
            ):
                yield [cell for cell in zip(names, values) if cell[1] is not None]


def _open_csv(stream: pa.NativeFile, file: dict) -> FileContents:
    quirks: set[str] = set()
    spans: list[Span] = []
    records = split_csv(stream, file, quirks, spans)
    header = next(records, None)
    if header is None:
        raise ValueError("the file is empty")

    def iter_chunks() -> Iterator[Chunk]:
        while rows := list(islice(records, ROWS_PER_CHUNK)):
            columns = list(zip_longest(header, *rows))
            if len(columns) > len(header):
                raise ValueError("a record is longer than the header")
            yield len(rows), (_replace_csv_nulls(column[1:]) for column in columns)

    leaf_paths = [(standard_name(name),) for name in header]
    return FileContents(
        [(name, "string") for name in header],
        leaf_paths,
        iter_chunks(),
        None,
        quirks,
        spans,
    )


def _open_json(stream: pa.NativeFile, file: dict) -> FileContents:
    rows = json.loads(
        stream.read().decode("utf-8-sig"), parse_constant=lambda name: None
    )
    quirks = []
    by_column = file.get("by_column", False)
    if (
        by_column
        and isinstance(rows, dict)
        and all(isinstance(c, dict) for c in rows.values())
    ):
        row_labels = dict.fromkeys(label for cells in rows.values() for label in cells)
        rows = [
            {name: cells.get(label) for name, cells in rows.items()}
            for label in row_labels
        ]
        quirks = [IRREGULAR]
    if not isinstance(rows, list) or not all(isinstance(row, dict) for row in rows):
        raise ValueError("the document is not an array of objects")
    columns = _json_columns(rows)
    type_names = [
        "|".join(
            sorted({type(value).__name__ for value in values if value is not None})
        )
        or "null"
        for values in columns.values()
    ]
    chunk = len(rows), map(json_texts, columns.values())
    return FileContents(
        list(zip(columns, type_names)),
        _json_leaf_paths(columns),
        [chunk],
        len(rows),
        quirks,
    )


def _open_parquet(stream: pa.NativeFile, file: dict) -> FileContents:
    parquet_file = pq.ParquetFile(stream, coerce_int96_timestamp_unit="us")
    fields = list(parquet_file.schema_arrow)
    batches = parquet_file.iter_batches(
        ROWS_PER_CHUNK, get_row_groups(file), use_threads=False
    )
    return FileContents(
        [(field.name, str(field.type)) for field in fields],
        _arrow_leaf_paths(fields),
        ((batch.num_rows, batch.columns) for batch in batches),
        parquet_file.metadata.num_rows,
        spans=compute_parquet_spans(parquet_file, file),
    )


def _select_columns(
    contents: FileContents, chunk: Chunk, text_columns: list[str], values: pa.Schema
) -> Chunk:
    """Select the requested columns from a chunk, coalescing any that share a normalized name."""
    row_count, arrays = chunk
    text_arrays = dict.fromkeys(text_columns, pa.nulls(row_count, pa.string()))
    typed_arrays = {field.name: pa.nulls(row_count, field.type) for field in values}
    for (raw_name, _), array in zip(contents.columns, arrays):
        name = standard_name(raw_name)
        if name in typed_arrays and _are_types_compatible(
            array.type, typed_arrays[name].type
        ):
            typed_arrays[name] = pc.coalesce(
                typed_arrays[name], array.cast(typed_arrays[name].type, safe=False)
            )
        elif name in text_arrays:
            text_arrays[name] = pc.coalesce(text_arrays[name], _cast_to_string(array))
    return row_count, [*text_arrays.values(), *typed_arrays.values()]


def _are_types_compatible(source_type: pa.DataType, target_type: pa.DataType) -> bool:
    type_predicates = (
        pa.types.is_signed_integer,
        pa.types.is_floating,
        pa.types.is_timestamp,
    )
    return any(
        predicate(source_type) and predicate(target_type)
        for predicate in type_predicates
    )


def _replace_csv_nulls(fields: tuple[str | None, ...]) -> pa.Array:
    strings = pa.array(fields, pa.string())
    return pc.if_else(pc.is_in(strings, pa.array(CSV_NULLS)), None, strings)


def _cast_to_string(array: pa.Array) -> pa.Array:
    try:
        return array.cast(pa.string())
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return json_texts(array.to_pylist())


def json_texts(values: list) -> pa.Array:
    def serialize(value: object) -> str:
        if isinstance(value, str):
            return _sanitize_surrogates(value)
        return json.dumps(_normalize_keys(value), default=str)

    return pa.array(
        [None if value is None else serialize(value) for value in values], pa.string()
    )


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _normalize_keys(value: object) -> object:
    if not isinstance(value, dict):
        return value
    return {standard_name(key): _normalize_keys(child) for key, child in value.items()}


def _json_columns(values: list) -> dict[str, list]:
    objects = [value for value in values if isinstance(value, dict)]
    names = dict.fromkeys(name for item in objects for name in item)
    return {
        _sanitize_surrogates(name): [item.get(name) for item in objects]
        for name in names
    }


def _json_leaf_paths(columns: dict[str, list]) -> list[tuple[str, ...]]:
    return [
        (standard_name(name), *subpath)
        for name, values in columns.items()
        for subpath in _json_leaf_paths(_json_columns(values)) or [()]
    ]


def _arrow_leaf_paths(fields: Iterable[pa.Field]) -> list[tuple[str, ...]]:
    return [
        (standard_name(field.name), *subpath)
        for field in fields
        for subpath in (
            _arrow_leaf_paths(field.type) if pa.types.is_struct(field.type) else [()]
        )
    ]

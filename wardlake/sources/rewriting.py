"""Rewrite a file in its original format with selected records removed."""

import csv
import io
import json
from collections.abc import Container, Iterable, Iterator, Sequence
from itertools import chain, groupby
from shutil import copyfileobj

import pyarrow as pa
import pyarrow.parquet as pq

from wardlake.sources.csv_records import parse_csv_records
from wardlake.sources.files import open_file, writing
from wardlake.sources.parts import open_part, get_row_groups


def drop_records(file: dict, record_numbers: Container[int]) -> None:
    """Rewrite the file at ``file_uri`` without the given 1-based record numbers."""
    copy_fn = {"csv": _copy_csv, "json": _copy_json, "parquet": _copy_parquet}[
        file["file_format"]
    ]
    with writing(file["file_uri"]) as target, open_file(file) as source:
        copy_fn(source, target, record_numbers)


def filter_part(part: dict, record_numbers: set[int], target_uri: str) -> None:
    """Write a file part to ``target_uri`` without the given 1-based record numbers."""
    with writing(target_uri) as target, open_part(part) as source:
        if part["file_format"] == "csv":
            # Record 0 is the header, which only the first part keeps.
            _copy_csv(
                source, target, record_numbers | {0} if part["part"] else record_numbers
            )
        elif part["file_format"] == "json":
            _copy_json(source, target, record_numbers)
        else:
            _copy_parquet(source, target, record_numbers, part)


def concat_parts(file: dict, part_uris: Sequence[str]) -> None:
    """Overwrite the file at ``file_uri`` with the concatenated outputs of :func:`filter_part`."""

    def open_sources() -> Iterator[pa.NativeFile]:
        for uri in part_uris:
            with open_file({"file_uri": uri}) as source:
                yield source

    concat_fn = {"csv": _concat_csv, "json": _concat_json, "parquet": _concat_parquet}[
        file["file_format"]
    ]
    with writing(file["file_uri"]) as target:
        concat_fn(open_sources(), target)


def _concat_csv(sources: Iterator[pa.NativeFile], target: pa.NativeFile) -> None:
    for source in sources:
        copyfileobj(source, target)


def _concat_json(sources: Iterator[pa.NativeFile], target: pa.NativeFile) -> None:
    def write_members(prefix: str, chunks: Iterable[list | dict], suffix: str) -> None:
        target.write(prefix.encode())
        for i, chunk in enumerate(filter(None, chunks)):
            target.write(f"{', ' if i else ''}{json.dumps(chunk)[1:-1]}".encode())
        target.write(suffix.encode())

    first_document = json.loads(next(sources).read())
    documents = chain(
        [first_document], (json.loads(source.read()) for source in sources)
    )
    if isinstance(first_document, list):
        write_members("[", documents, "]")
        return
    for i, ((column_name,), column_parts) in enumerate(groupby(documents, list)):
        prefix = (", " if i else "{") + json.dumps(column_name) + ": {"
        write_members(prefix, (document[column_name] for document in column_parts), "}")
    target.write(b"}")


def _concat_parquet(sources: Iterator[pa.NativeFile], target: pa.NativeFile) -> None:
    first_file = pq.ParquetFile(next(sources))
    with pq.ParquetWriter(target, first_file.schema_arrow) as writer:
        for parquet_file in chain([first_file], map(pq.ParquetFile, sources)):
            for batch in parquet_file.iter_batches(use_threads=False):
                writer.write(batch)


def _copy_csv(
    source: pa.NativeFile, target: pa.NativeFile, dropped: Container[int]
) -> None:
    records = parse_csv_records(
        io.TextIOWrapper(source, "utf-8-sig", newline="\n"), set()
    )
    with io.TextIOWrapper(target, "utf-8", newline="") as stream:
        csv.writer(stream).writerows(
            row for i, row in enumerate(records) if i not in dropped
        )


def _copy_json(
    source: pa.NativeFile, target: pa.NativeFile, dropped: Container[int]
) -> None:
    document = json.loads(source.read().decode("utf-8-sig"))
    if isinstance(document, list):
        document = [row for i, row in enumerate(document, 1) if i not in dropped]
    else:
        row_labels = dict.fromkeys(
            label for column in document.values() for label in column
        )
        for label in (label for i, label in enumerate(row_labels, 1) if i in dropped):
            for column in document.values():
                column.pop(label, None)
    target.write(json.dumps(document).encode())


def _copy_parquet(
    source: pa.NativeFile,
    target: pa.NativeFile,
    dropped: Container[int],
    part: dict | None = None,
) -> None:
    parquet_file, start_row = (
        pq.ParquetFile(source, coerce_int96_timestamp_unit="us"),
        1,
    )
    row_groups = get_row_groups(part or {})
    with pq.ParquetWriter(target, parquet_file.schema_arrow) as writer:
        for batch in parquet_file.iter_batches(
            row_groups=row_groups, use_threads=False
        ):
            writer.write(
                batch.filter([start_row + i not in dropped for i in range(len(batch))])
            )
            start_row += len(batch)

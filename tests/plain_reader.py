"""A landing folder read in plain Python, one file after the other, to compare the jobs with."""

import csv
import hashlib
import io
import json
from dataclasses import dataclass
from datetime import datetime

import pyarrow.parquet as pq

NULL_VALUES = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}


@dataclass
class LandingFile:
    path: str
    modified_at: datetime
    checksum: str
    dataset: str
    format: str | None
    status: str
    columns: list[str] | None = None
    rows: list[dict] | None = None

    @property
    def row_count(self) -> int | None:
        return None if self.rows is None else len(self.rows)


def read_top_level_files(data_dir: str) -> list[LandingFile]:
    """The files of all deliveries, oldest first. Rows are keyed by standard column name."""
    table = pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    files = [_read_file(**row) for row in table if row["file_path"].count("/") == 1]
    return sorted(files, key=lambda file: (file.modified_at, file.path))


def read_dataset_rows(data_dir: str, dataset: str) -> list[dict]:
    """The rows of a dataset's readable files, each with its ``file_path``."""
    files = [file for file in read_top_level_files(data_dir) if file.dataset == dataset]
    return [{"file_path": file.path} | row for file in files for row in file.rows or []]


def _read_file(file_path: str, modified_at: datetime, file_bytes: bytes) -> LandingFile:
    dataset, *suffixes = file_path.split("/")[1].split(".")
    reader = {"csv": _parse_csv, "json": _parse_json, "parquet": _parse_parquet}.get(
        "".join(suffixes[-1:])
    )
    facts = (file_path, modified_at, hashlib.sha256(file_bytes).hexdigest(), dataset)
    if not reader:
        return LandingFile(*facts, None, "ignored")
    try:
        columns, rows = reader(file_bytes)
    except (AssertionError, ValueError, OSError, csv.Error):
        return LandingFile(*facts, suffixes[-1], "unreadable")
    return LandingFile(
        *facts, suffixes[-1], "loaded", columns, [_normalize_value(row) for row in rows]
    )


def _normalize_value(value: object, name: str = "") -> object:
    if isinstance(value, dict):
        named = {
            key.strip().lower().replace(" ", "_"): inner for key, inner in value.items()
        }
        return {key: _normalize_value(inner, key) for key, inner in named.items()}
    if isinstance(value, str) and name in ("received_at", "record_id"):
        return int(value) if name == "record_id" else datetime.fromisoformat(value)
    return None if value != value else value


def _parse_csv(content: bytes) -> tuple[list[str], list[dict]]:
    lines = io.StringIO(content.decode("utf-8-sig"), newline="")
    header, *records = [record for record in csv.reader(lines, strict=True) if record]
    assert all(len(record) <= len(header) for record in records)
    return header, [
        {k: v for k, v in zip(header, record) if v not in NULL_VALUES}
        for record in records
    ]


def _parse_json(content: bytes) -> tuple[list[str], list[dict]]:
    rows = json.loads(content.decode())
    assert isinstance(rows, list) and all(isinstance(row, dict) for row in rows)
    return sorted({key for row in rows for key in row}), rows


def _parse_parquet(content: bytes) -> tuple[list[str], list[dict]]:
    table = pq.read_table(io.BytesIO(content))
    return table.column_names, table.to_pylist()

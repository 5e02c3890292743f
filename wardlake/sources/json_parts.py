"""Split a large JSON file into parts, holding at most one part in memory at a time."""

import codecs
import json
import re
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa

from wardlake.sources.files import open_file
from wardlake.sources.parts import Span, open_part

_WHITESPACE_PATTERN = re.compile("[ \t\r\n]*")


class JsonSplitPlan(NamedTuple):
    """A file's split plan. ``sample`` is a small array of records with the same columns and types."""

    spans: list[Span]
    rows: int
    by_column: bool
    sample: bytes


def read_json_part(part: dict) -> list | dict:
    """Parse a file part into a list of records, or an object holding a slice of one column."""
    with open_part(part) as stream:
        return json.loads(stream.read().decode(), parse_constant=lambda name: None)


def plan_json_split(file: dict) -> JsonSplitPlan | None:
    """Plan how to split a JSON file that exceeds its ``part_bytes``.

    Malformed files and files with duplicate column names are left to be read and validated whole.
    """
    if file["file_format"] != "json" or "part_bytes" not in file:
        return None
    with open_file(file) as stream, suppress(ValueError, RecursionError):
        if stream.size() > file["part_bytes"]:
            spans = list(_JsonScanner(stream, file["part_bytes"]).spans())
            return _build_split_plan(file, spans) if len(spans) > 1 else None
    return None


def _build_split_plan(file: dict, spans: list[Span]) -> JsonSplitPlan:
    column_offsets, samples_by_column, row_labels, row_count = {}, {}, set(), 0
    for span in spans:
        rows = read_json_part({**file, "span": span})
        if isinstance(rows, list):
            if not all(isinstance(row, dict) for row in rows):
                raise ValueError("a record is not an object")
            row_count += len(rows)
        else:
            [(name, cells)] = rows.items()
            if column_offsets.setdefault(name, span.head_start) != span.head_start:
                raise ValueError("a column is named twice")
            row_labels.update(cells)
            rows = ({name: value} for value in (None, *cells.values()))
        for column, value in (cell for row in rows for cell in row.items()):
            sample_value = samples_by_column.setdefault(column, {}).setdefault(
                type(value), type(value)()
            )
            if isinstance(value, dict):
                _merge_keys(sample_value, value)
    row_count += len(row_labels)
    sample = [
        {name: item}
        for name, by_type in samples_by_column.items()
        for item in by_type.values()
        if row_count
    ]
    return JsonSplitPlan(
        spans, row_count, bool(column_offsets), json.dumps(sample).encode()
    )


def _merge_keys(target: dict, source: dict) -> None:
    for key, child in source.items():
        target.setdefault(key)
        if isinstance(child, dict):
            target[key] = target[key] or {}
            _merge_keys(target[key], child)


class _JsonScanner:
    """Incremental JSON scanner. Decodes as Latin-1 so that string positions equal byte offsets."""

    def __init__(self, stream: pa.NativeFile, part_bytes: int):
        self._stream = stream
        self._part_bytes = part_bytes
        self._decode = json.JSONDecoder().raw_decode
        prefix = stream.read(len(codecs.BOM_UTF8))
        self._text = prefix.decode("latin-1")
        self._base = 0
        self._at = len(prefix) if prefix == codecs.BOM_UTF8 else 0

    def spans(self) -> Iterator[Span]:
        """Yield the part spans of a top-level array, or of each object in a top-level object."""
        if self._need("[{") == "[":
            yield from self._members(self._position - 1, "]")
        else:
            delimiter = ","
            while delimiter == ",":
                head_start = self._position
                self._need(":", after_value=True)
                self._need("{")
                yield from self._members(head_start, "}")
                delimiter = self._need(",}")
        self._take("")
        if not _WHITESPACE_PATTERN.fullmatch(self._text, self._at):
            raise ValueError("text follows the document")

    @property
    def _position(self) -> int:
        return self._base + self._at

    def _members(self, head_start: int, closing_delimiter: str) -> Iterator[Span]:
        head_end = start = self._position
        if delimiter := self._take(closing_delimiter):
            yield Span(head_start, head_end, start, start)
        while delimiter != closing_delimiter:
            if closing_delimiter == "}":
                self._need(":", after_value=True)
            delimiter = self._need("," + closing_delimiter, after_value=True)
            if (
                delimiter == closing_delimiter
                or self._position - start >= self._part_bytes
            ):
                yield Span(head_start, head_end, start, self._position - 1)
                start = self._position

    def _need(self, delimiters: str, after_value: bool = False) -> str:
        if delimiter := self._take(delimiters, after_value):
            return delimiter
        raise ValueError(f"one of {delimiters} is missing")

    def _take(self, delimiters: str, after_value: bool = False) -> str:
        """Consume one of ``delimiters`` if it comes next. A value may extend past the buffer."""
        while True:
            with suppress(ValueError):
                offset = _WHITESPACE_PATTERN.match(self._text, self._at).end()
                if after_value:
                    offset = _WHITESPACE_PATTERN.match(
                        self._text, self._decode(self._text, offset)[1]
                    ).end()
                next_char = self._text[offset : offset + 1]
                if next_char and next_char in delimiters:
                    self._at = offset + 1
                    return next_char
                if next_char and not after_value:
                    return ""
            unconsumed = self._text[self._at :]
            chunk = self._stream.read(max(len(unconsumed), self._part_bytes))
            if not chunk:
                return ""
            self._text, self._base, self._at = (
                unconsumed + chunk.decode("latin-1"),
                self._position,
                0,
            )

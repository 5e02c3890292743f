"""Parse raw CSV into records and detect format quirks that Spark's CSV reader mishandles."""

import csv
import re
from collections.abc import Iterable, Iterator
from itertools import chain

# A file with line breaks inside fields is not splittable.
MULTI_LINE = "multi-line"
# A file that Spark's reader would corrupt: it alters carriage returns and text after a quote.
IRREGULAR = "irregular"

_MAX_FIELD_SIZE = 2**31 - 1
# Only LF and CRLF end a line. Mask bare CRs with a lone surrogate, which cannot occur in UTF-8.
_BARE_CR, _HIDDEN_CR = re.compile("\r(?!\n)"), chr(0xD800)


def parse_csv_records(lines: Iterable[str], quirks: set[str]) -> Iterator[list[str]]:
    """Yield records from lines that include their terminators, updating ``quirks`` in place.

    Blank lines are skipped, and text after a closing quote is kept as part of its field. An
    unclosed quote at the end of the input raises :class:`ValueError`.
    """
    record_lines: list[str] = []
    line_endings, exhausted = set(), False

    def buffer_lines() -> Iterator[str]:
        nonlocal exhausted
        for line in lines:
            record_lines.append(_BARE_CR.sub(_HIDDEN_CR, line))
            yield record_lines[-1]
        exhausted = True

    csv.field_size_limit(_MAX_FIELD_SIZE)
    line_iter = buffer_lines()
    strict_reader = csv.reader(line_iter, strict=True)
    while not exhausted:
        record_lines.clear()
        try:
            record = next(strict_reader, None)
        except csv.Error:
            quirks.add(IRREGULAR)
            record = next(csv.reader(chain(record_lines.copy(), line_iter)))
            if exhausted:
                raise ValueError("a quote is never closed") from None
        if not record:
            continue
        if record_lines[-1].endswith("\n"):
            line_endings.add(record_lines[-1].endswith("\r\n"))
        content = "".join(record)
        is_blank = len(record) == 1 and not content.strip()
        if (
            "\r" in content
            or _HIDDEN_CR in content
            or is_blank
            or len(line_endings) > 1
        ):
            quirks.add(IRREGULAR)
            record = [field.replace(_HIDDEN_CR, "\r") for field in record]
        if len(record_lines) > 1:
            quirks.add(MULTI_LINE)
        yield record

"""Text normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    initcap,
    lit,
    lower,
    regexp_replace,
    rlike,
    split,
    transform,
    when,
)

from wardlake.functions.columns import ColumnOrName

UNKNOWN = "unknown"

# The code points with the Unicode White_Space property, as inclusive ranges.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code_point)
    for first, last in _WHITE_SPACE_RANGES
    for code_point in range(first, last + 1)
)


def stripped(text: ColumnOrName) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase a string for case-insensitive name comparison."""
    return lower(stripped(text))


def title_cased(text: ColumnOrName) -> Column:
    """Trim and title-case a string, treating any non-letter (``_``, ``-``) as a word boundary."""
    tokens = split(stripped(text), r"(?<=\P{L})")
    return array_join(transform(tokens, lambda token: initcap(token)), "")


def or_unknown(text: ColumnOrName) -> Column:
    """Replace null with the ``UNKNOWN`` placeholder."""
    return coalesce(text, lit(UNKNOWN))


def is_absent(text: ColumnOrName) -> Column:
    """Check whether a string is null, blank or exactly the ``UNKNOWN`` placeholder."""
    return (or_unknown(text) == UNKNOWN) | (stripped(text) == "")


def informative(text: ColumnOrName) -> Column:
    """Trim and lowercase a string, returning null if the result is empty or ``UNKNOWN``."""
    value = folded(text)
    return when(~value.isin("", UNKNOWN), value)


def phone_digits(phone: ColumnOrName) -> Column:
    """Return the digits of a phone number, or null for placeholders without a non-zero digit."""
    return when(rlike(phone, lit("[1-9]")), regexp_replace(phone, "[^0-9]+", ""))

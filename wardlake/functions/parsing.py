"""Lenient number and date parsing: malformed values become null instead of raising errors."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    nanvl,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from wardlake.functions.columns import ColumnOrName, as_column, quoted_column
from wardlake.functions.text import stripped

# Accepted input formats. Spark's casts alone would also accept "7d", "NaN" or a bare year.
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?"
_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_US_DATE_PATTERN = "[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_DATE_FIELD_PATTERNS = {
    "yyyy": "((?!0000)[0-9]{4})",
    "MM": "([0-9]{2})",
    "dd": "([0-9]{2})",
}
# Date format suffix that allows an optional time, separated by ``T`` or a space.
OPTIONAL_TIME_FORMAT = "[ HH:mm:ss]"


def _match_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Return the trimmed string if it fully matches ``pattern``, otherwise null.

    Casting null is free, while ``try_cast`` throws and catches an exception for each invalid value.
    """
    return get(regexp_extract_all(text, lit(rf"(?U)^\s*+({pattern})\s*+\z"), 1), 0)


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it passes ``>`` filters."""
    return nanvl(number, lit(None).cast("float"))


def to_number(text: ColumnOrName) -> Column:
    """Parse a decimal string, with optional sign and exponent, as a finite double."""
    number = _match_or_null(text, _NUMBER_PATTERN).try_cast("double")
    # Modulo infinity preserves finite values and turns overflows into NaN without parsing twice.
    return nan_to_null(number % float("inf"))


def to_whole_number(text: ColumnOrName) -> Column:
    """Parse an integer-valued string (``30`` or ``30.0``) as a bigint without losing precision."""
    decimal_value = _match_or_null(text, _NUMBER_PATTERN).try_cast("decimal(38,18)")
    return when(decimal_value % 1 == 0, decimal_value.try_cast("bigint"))


def to_datetime(text: ColumnOrName, further_formats: Sequence[str] = ()) -> Column:
    """Parse a date string as ``timestamp_ntz``, returning null for invalid dates.

    Accepts ``yyyy-MM-dd``, optionally followed by ``T`` or a space and ``HH:mm:ss``, and
    ``MM/dd/yyyy``. ``further_formats`` are fallback Spark datetime patterns, tried in order.
    """
    us_as_iso = regexp_replace(
        _match_or_null(text, _US_DATE_PATTERN), "(..)/(..)/(....)", "$3-$1-$2"
    )
    iso = when(as_column(text).contains("/"), us_as_iso).otherwise(
        _match_or_null(text, f"{_ISO_DATE_PATTERN}(?:[T ]{_TIME_PATTERN})?")
    )
    fallbacks = (try_to_timestamp(stripped(text), lit(fmt)) for fmt in further_formats)
    return coalesce(*(parsed.try_cast("timestamp_ntz") for parsed in (iso, *fallbacks)))


def parse_date_with_format(text: ColumnOrName, date_format: str) -> Column:
    """Parse the trimmed string as ``timestamp_ntz`` if it is a valid date in exactly this format.

    The format must contain ``yyyy``, ``MM`` and ``dd`` with any literal separators, as in
    ``dd.MM.yyyy``, and may end with ``OPTIONAL_TIME_FORMAT``.
    """
    tokens = re.split("(yyyy|MM|dd)", date_format.removesuffix(OPTIONAL_TIME_FORMAT))
    fields = tokens[1::2]
    if sorted(fields) != sorted(_DATE_FIELD_PATTERNS):
        raise ValueError(
            f"The spelling {date_format!r} must have each of yyyy, MM and dd once."
        )
    pattern = "".join(
        _DATE_FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens
    )
    pattern += (
        f"((?:[T ]{_TIME_PATTERN})?)"
        if date_format.endswith(OPTIONAL_TIME_FORMAT)
        else "()"
    )
    iso_replacement = (
        "-".join(f"${fields.index(field) + 1}" for field in _DATE_FIELD_PATTERNS) + "$4"
    )
    return regexp_replace(
        _match_or_null(text, pattern), pattern, iso_replacement
    ).try_cast("timestamp_ntz")


def normalize_date_format(text: ColumnOrName, date_formats: Sequence[str]) -> Column:
    """Reformat dates matching ``date_formats`` for :func:`to_datetime`; keep other values as is."""
    return coalesce(
        *(parse_date_with_format(text, fmt).cast("string") for fmt in date_formats),
        text,
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a string with :func:`to_datetime` and cast the result to a date."""
    return to_datetime(text).cast("date")


def to_system_time(text: ColumnOrName) -> Column:
    """Parse a system-generated timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return regexp_extract(text, rf"^{_ISO_DATE_PATTERN} {_TIME_PATTERN}\z", 0).try_cast(
        "timestamp_ntz"
    )


def epoch_seconds(time: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to Unix epoch seconds, regardless of the session time zone."""
    return (as_column(time) - lit("1970-01-01").cast("timestamp_ntz")).cast("bigint")


_PARSERS = {
    DoubleType(): to_number,
    LongType(): to_whole_number,
    TimestampNTZType(): to_datetime,
}


def parse_as_type(text: Column, target_type: DataType) -> Column:
    """Parse a string column as ``target_type``."""
    return (
        _PARSERS[target_type](text)
        if target_type in _PARSERS
        else text.try_cast(target_type)
    )


def coerce_column(df: DataFrame, name: str, target_type: DataType) -> Column:
    """Parse or cast column ``name`` to ``target_type``, returning a typed null if it is missing.

    A column that already has the type is returned unchanged to preserve predicate pushdown.
    """
    if name not in df.columns:
        return lit(None).cast(target_type)
    column = quoted_column(name)
    source_type = df.schema[name].dataType
    if source_type == target_type:
        return column
    return (
        parse_as_type(column, target_type)
        if source_type == StringType()
        else column.try_cast(target_type)
    )

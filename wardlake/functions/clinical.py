"""Row-level clinical rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    floor,
    lit,
    regexp_substr,
    upper,
    when,
)

from wardlake.functions.columns import ColumnOrName, as_column
from wardlake.functions.parsing import parse_date
from wardlake.functions.text import stripped

# Compute ages against a fixed year so that reports are reproducible across runs.
AGE_REFERENCE_YEAR = 2026
MAX_AGE = 120


def age(birth_date: ColumnOrName, year: int = AGE_REFERENCE_YEAR) -> Column:
    """Compute the age reached in ``year`` from a birth date string."""
    return lit(year) - F.year(parse_date(birth_date))


def is_plausible_age(years: ColumnOrName, max_age: int = MAX_AGE) -> Column:
    """Check whether an age is non-null and between 0 and ``max_age``. Never returns null."""
    return coalesce(as_column(years).between(0, max_age), lit(False))


def age_band(years: ColumnOrName) -> Column:
    """Return the ten-year age band, such as ``40-49``, or null if the age is implausible."""
    decade = floor(as_column(years) / 10) * 10
    return when(is_plausible_age(years), concat_ws("-", decade, decade + 9))


def is_out_of_range(
    value: ColumnOrName, low: ColumnOrName, high: ColumnOrName
) -> Column:
    """Check whether a value is below ``low`` or above ``high``. Null comparisons count as false."""
    value = as_column(value)
    return coalesce((value < as_column(low)) | (value > as_column(high)), lit(False))


def classify_trend(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Classify the trend of a test where higher is worse; ``stable`` if either value is null."""
    earlier = as_column(earlier)
    later = as_column(later)
    direction = when(later > earlier, "worsening").when(later < earlier, "improving")
    return direction.otherwise("stable")


def normalize_diagnosis_code(code: ColumnOrName) -> Column:
    """Trim and uppercase a diagnosis code."""
    return upper(stripped(code))


def code_category(code: ColumnOrName) -> Column:
    """Extract the three-character ICD-10 category (``E11`` from ``e11.9``); null if malformed."""
    return regexp_substr(normalize_diagnosis_code(code), lit("^[A-Z][0-9][0-9A-Z]"))

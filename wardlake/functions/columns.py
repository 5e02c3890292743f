"""Helpers for normalizing, quoting and referencing column names from external sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a top-level column name so that it can safely contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_column(name: str) -> Column:
    """Return the top-level column ``name``, escaping any special characters."""
    return col(quoted(name))


def standard_name(name: str) -> str:
    """Normalize a column name: ``" Date Of Birth"`` becomes ``date_of_birth``."""
    return name.strip().lower().replace(" ", "_")


def nulls_last_sort_key(*columns: ColumnOrName) -> Column:
    """Build a struct sort key that orders by ``columns`` ascending, with nulls last."""
    return struct(*(field for column in columns for field in (isnull(column), column)))


def has_flat_schema(df: DataFrame) -> bool:
    """Check whether a DataFrame has at least one column and no struct, array or map columns."""
    return bool(df.columns) and not any("<" in dtype for _, dtype in df.dtypes)


def row_hash(df: DataFrame) -> Column:
    """Hash the non-map columns for partitioning. Unlike a random key, this is stable on retries."""
    return F.hash(*(quoted(name) for name, dtype in df.dtypes if "map<" not in dtype))


def optimizer_barrier(column: ColumnOrName) -> Column:
    """Wrap a value in a single-row generator to prevent the optimizer from inlining it."""
    return explode(array(column))

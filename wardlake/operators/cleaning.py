"""Schema-agnostic cleaning of raw datasets."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count_if,
    exists,
    expr,
    flatten,
    from_json,
    lit,
    nullif,
    pmod,
    size,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from wardlake.functions.columns import (
    quoted_column,
    has_flat_schema,
    quoted,
    standard_name,
)
from wardlake.functions.parsing import nan_to_null
from wardlake.functions.text import UNKNOWN, or_unknown
from wardlake.scaling.bitmaps import MARKED, bitmap, most_bits, with_mark
from wardlake.scaling.frames import union_by_name
from wardlake.scaling.joins import join_hot_keys
from wardlake.scaling.scratch import checkpoint

# Counter columns that ``clean_with_counters`` adds to each cleaned row.
ROW_COUNT_COLUMN = "_copies"
NULL_COUNT_COLUMN = "_null_cells"

_BITS_PER_DUPLICATE = 128


class DuplicateColumnError(ValueError):
    """Raised when multiple columns would have the same name."""


def require_unique_names(names: Iterable[str]) -> list[str]:
    """Return the names as a list, raising :class:`DuplicateColumnError` on duplicates."""
    counts = Counter(names)
    if duplicates := sorted(name for name, count in counts.items() if count > 1):
        raise DuplicateColumnError(
            f"Several columns would be named {', '.join(map(repr, duplicates))}"
        )
    return list(counts)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip and lower-case the column names, and replace spaces with underscores."""
    names = require_unique_names(map(standard_name, df.columns))
    return df if names == df.columns else df.toDF(*names)


def flatten_structs(df: DataFrame, merge: bool = False) -> DataFrame:
    """Recursively flatten structs into ``parent_child`` columns, placed after non-struct columns.

    With ``merge``, columns with the same flattened name are coalesced, for example when files
    nest the same field differently.
    """
    fields = sorted(df.schema, key=lambda field: isinstance(field.dataType, StructType))
    if not fields or not isinstance(fields[-1].dataType, StructType):
        return df
    leaf_fields = [
        leaf
        for f in fields
        for leaf in _iter_leaf_fields(f.name, quoted(f.name), f.dataType)
    ]
    if not merge:
        require_unique_names(name for name, _ in leaf_fields)
    expressions: dict[str, str] = {}
    for name, path in leaf_fields:
        expressions[name] = (
            f"coalesce({expressions[name]}, {path})" if name in expressions else path
        )
    return df.selectExpr(
        *(f"{expression} AS {quoted(name)}" for name, expression in expressions.items())
    )


def standardize(df: DataFrame) -> DataFrame:
    """Normalise column names, flatten structs and replace NaN with null."""
    flat_df = flatten_structs(normalize_columns(df))
    return flat_df.withColumns(
        {name: nan_to_null(quoted(name)) for name in _get_float_columns(flat_df)}
    )


def fill_unknown(df: DataFrame) -> DataFrame:
    """Fill nulls in string columns with ``unknown``. Other types keep their nulls."""
    return df.na.fill(UNKNOWN)


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows by grouping, which supports map columns, unlike ``distinct``."""
    return _count_identical_rows(df, df.columns).drop(ROW_COUNT_COLUMN)


def clean(df: DataFrame) -> DataFrame:
    """Standardise, fill null strings and deduplicate. Values are neither trimmed nor parsed."""
    return deduplicate_rows(fill_unknown(standardize(df)))


def count_null_cells(df: DataFrame) -> Column:
    """Return an expression that counts the null cells in each row."""
    terms = [f"int({quoted(name)} IS NULL)" for name in df.columns] or ["0"]
    while len(terms) > 1:
        # Pairwise addition keeps the expression tree shallow for wide tables.
        terms = [*terms[2:], f"({terms[0]} + {terms[1]})"]
    return expr(terms[0])


def clean_with_counters(df: DataFrame, rescan: bool = False) -> DataFrame:
    """Clean as in :func:`clean`, counting each row's source rows and null cells in the same shuffle.

    Use ``rescan`` for input that is cheap to read again: row hashes are counted first, and only
    possible duplicates are then shuffled and compared. The result is the same.
    """
    flat_df = standardize(df)
    filled_df = fill_unknown(
        flat_df.withColumn(NULL_COUNT_COLUMN, count_null_cells(flat_df))
    )
    null_count = F.sum(NULL_COUNT_COLUMN).alias(NULL_COUNT_COLUMN)
    if not (rescan and has_flat_schema(flat_df)):
        return _count_identical_rows(filled_df, flat_df.columns, null_count)
    flagged_df = _flag_possible_duplicates(filled_df, flat_df.columns)
    # Grouping normalises -0.0 to 0.0. Adding zero does the same for rows that skip the grouping.
    normalized_floats = {
        name: quoted_column(name) + lit(0).cast("float")
        for name in _get_float_columns(flat_df)
    }
    unique_df = (
        flagged_df.filter(~col(MARKED))
        .drop(MARKED)
        .withColumns(normalized_floats | {ROW_COUNT_COLUMN: lit(1)})
    )
    return _count_identical_rows(
        flagged_df.filter(MARKED), flat_df.columns, null_count
    ).unionByName(unique_df)


def count_cells(records: DataFrame, files: DataFrame) -> DataFrame:
    """Compute the :func:`clean_with_counters` counters for any number of datasets at once.

    ``records`` contains ``dataset`` and a ``cells`` map, with nested values encoded as JSON.
    ``files`` contains each file's ``dataset`` and leaf field paths (``leaves``), which are used to
    detect fields missing from a record.
    """

    def is_leaf_path(path: Column) -> Column:
        depth = size(path)
        return ~exists(
            "paths", lambda p: (size(p) > depth) & (F.slice(p, 1, depth) == path)
        )

    def extract_value(path: Column) -> Column:
        return aggregate(
            F.slice(path, 2, size(path)),
            col("cells")[path[0]],
            lambda document, name: from_json(document, "map<string,string>")[name],
        )

    paths = array_distinct(flatten(collect_set("leaves"))).alias("paths")
    schemas = checkpoint(
        files.groupBy("dataset")
        .agg(paths)
        .withColumn("paths", F.filter("paths", is_leaf_path))
    )
    null_count = size("values") - size(array_compact("values"))
    counts = (
        join_hot_keys(records, schemas, ["dataset"])
        .select("dataset", transform("paths", extract_value).alias("values"))
        .groupBy("dataset", transform("values", or_unknown))
        .agg(
            F.count("*").alias(ROW_COUNT_COLUMN),
            F.sum(null_count).alias(NULL_COUNT_COLUMN),
        )
    )
    return union_by_name(
        [
            schemas.select("dataset"),
            counts.select("dataset", ROW_COUNT_COLUMN, NULL_COUNT_COLUMN),
        ]
    )


def compute_quality_metrics(
    datasets: Mapping[str, DataFrame], cell_counts: DataFrame | None = None
) -> DataFrame:
    """Compute cleaning metrics for each dataset from its row counters or from ``cell_counts``."""
    rows_in = zeroifnull(F.sum(ROW_COUNT_COLUMN))
    rows_out = count_if(col(ROW_COUNT_COLUMN) > 0)
    metrics = (
        rows_in.alias("rows_in"),
        rows_out.alias("rows_out"),
        zeroifnull(F.sum(NULL_COUNT_COLUMN)).alias("nulls_handled"),
        (rows_in - rows_out).alias("duplicates_removed"),
        # Always zero: files with an unsupported encoding are rejected entirely, never repaired.
        lit(0).cast("bigint").alias("encoding_fixed"),
    )
    dataset_metrics = [
        df.agg(lit(name).alias("dataset"), *metrics) for name, df in datasets.items()
    ]
    return union_by_name(
        dataset_metrics
        if cell_counts is None
        else [*dataset_metrics, cell_counts.groupBy("dataset").agg(*metrics)]
    )


def alias_patient_key(events: DataFrame) -> DataFrame:
    """Rename ``patient_ref`` to ``patient_id``, coalescing them if a feed's files use both."""
    if not {"patient_id", "patient_ref"} <= set(events.columns):
        return events.withColumnRenamed("patient_ref", "patient_id")
    patient_id = coalesce(nullif("patient_id", lit(UNKNOWN)), "patient_ref")
    return events.withColumn("patient_id", patient_id).drop("patient_ref")


def prepare_events(events: DataFrame) -> DataFrame:
    """Standardise raw events for the operators without deduplicating. Supports streaming input.

    When duplicates cannot affect the result, this avoids the shuffle that :func:`clean` requires.
    """
    return alias_patient_key(fill_unknown(standardize(events)))


def _count_identical_rows(
    df: DataFrame, columns: list[str], *extra_aggregations: Column
) -> DataFrame:
    return df.groupBy(*map(quoted, columns)).agg(
        F.count("*").alias(ROW_COUNT_COLUMN), *extra_aggregations
    )


def _flag_possible_duplicates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Flag every duplicate row. False positives become more likely as the bitmap fills."""
    row_hash = xxhash64(*map(quoted, columns))
    hash_counts = df.groupBy(row_hash.alias("hash")).count()
    duplicate_hashes = checkpoint(hash_counts.filter(col("count") > 1).select("hash"))
    num_bits = min(
        duplicate_hashes.count() * _BITS_PER_DUPLICATE + 1, most_bits(df.sparkSession)
    )
    duplicate_bitmap = checkpoint(bitmap(duplicate_hashes, pmod("hash", num_bits)))
    return with_mark(df, pmod(row_hash, num_bits), duplicate_bitmap)


def _get_float_columns(df: DataFrame) -> list[str]:
    return [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]


def _iter_leaf_fields(
    name: str, path: str, data_type: DataType
) -> Iterator[tuple[str, str]]:
    """Yield the flattened name and the path of each leaf field in a column."""
    if not isinstance(data_type, StructType):
        yield name, path
        return
    for field in data_type:
        child_name = f"{name}_{standard_name(field.name)}"
        yield from _iter_leaf_fields(
            child_name, f"{path}.{quoted(field.name)}", field.dataType
        )

"""Diagnosis operators: ICD-10 chapter mapping and comorbidity analysis."""

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lpad,
    min_by,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring,
    xxhash64,
)

from wardlake.functions.clinical import code_category
from wardlake.functions.parsing import parse_date, coerce_column
from wardlake.functions.text import UNKNOWN, or_unknown
from wardlake.scaling.joins import broadcast_if_small
from wardlake.scaling.scratch import checkpoint
from wardlake.scaling.settings import get_shuffle_partitions
from wardlake.schemas import LONG

TOP_CHAPTERS = 15
# 2**14 registers: 8 KiB per sketch and a standard error below 1%.
SKETCH_PRECISION = 14


def expand_chapter_ranges(ranges: DataFrame) -> DataFrame:
    """Expand code ranges into a ``category`` to ``chapter`` lookup with a broadcast hint.

    Expanding the ranges turns a range join into a hash join. A category is a letter, a digit
    and a letter or digit, so the result has at most 9,360 rows regardless of the input.
    """
    expanded = ranges.withColumn("category", lit(""))
    for charset in (
        string.ascii_uppercase,
        string.digits,
        string.digits + string.ascii_uppercase,
    ):
        expanded = expanded.withColumn("next", explode(split(lit(charset), "")))
        expanded = expanded.withColumn("category", concat("category", "next"))
    bounds = substring("code_range", 1, 3), substring("code_range", -3, 3)
    return broadcast(
        expanded.filter(col("category").between(*bounds))
        .groupBy("category")
        .agg(min_by("chapter_name", "code_range").alias("chapter"))
    )


def chapter_by_range(diagnoses: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add the ``chapter`` of the first ``code_range`` that contains the code's category."""
    return (
        diagnoses.withColumn("category", or_unknown(code_category("icd10_code")))
        .join(expand_chapter_ranges(ranges), "category", "left")
        .select(diagnoses["*"], or_unknown("chapter").alias("chapter"))
    )


def chapter_by_prefix(diagnoses: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``chapter`` by matching lookup prefixes against the unnormalized code.

    The match with the lowest ``line_no`` takes precedence, regardless of prefix length. Using one
    hash join per prefix length avoids row fan-out and reaggregation.
    """
    chapter = col("chapter") if "chapter" in prefixes.columns else lit(UNKNOWN)
    entry = struct(coerce_column(prefixes, "line_no", LONG), chapter.alias("chapter"))
    first_entries = checkpoint(
        prefixes.dropna(subset="code_prefix").groupBy("code_prefix").agg(F.min(entry))
    )
    lengths = first_entries.agg(collect_set(F.length("code_prefix"))).first()[0]
    lookup = broadcast_if_small(first_entries)
    joined = diagnoses
    for length in lengths:
        joined = joined.join(
            lookup.toDF(f"_prefix_{length}", f"_line_{length}"),
            substring("icd10_code", 1, length) == col(f"_prefix_{length}"),
            "left",
        )
    match_columns = [f"_line_{length}" for length in lengths]
    first_match = (
        array_min(array(*match_columns))["chapter"] if match_columns else lit(None)
    )
    return joined.select(diagnoses["*"], or_unknown(first_match).alias("chapter"))


def chapter_by_code(diagnoses: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``chapter`` by exact code, with one row per match and null for unmatched codes."""
    if "chapter" not in codes.columns:
        return with_unknown_chapter(diagnoses)
    lookup = broadcast_if_small(
        codes.select(col("icd10_code").alias("_code"), "chapter")
    )
    return diagnoses.join(lookup, col("icd10_code") == col("_code"), "left").drop(
        "_code"
    )


def with_unknown_chapter(diagnoses: DataFrame) -> DataFrame:
    """Set ``chapter`` to ``unknown`` for every diagnosis."""
    return diagnoses.withColumn("chapter", lit(UNKNOWN))


# Mappers keyed by the column that identifies each lookup type, in order of precedence.
_CHAPTER_MAPPERS = {
    "code_prefix": chapter_by_prefix,
    "icd10_code": chapter_by_code,
    "code_range": chapter_by_range,
}


def with_chapter(diagnoses: DataFrame, lookup: DataFrame | None) -> DataFrame:
    """Add ``chapter`` using the mapper for the lookup's schema, falling back to ``unknown``."""
    for key_column, mapper in _CHAPTER_MAPPERS.items():
        if lookup is not None and key_column in lookup.columns:
            return mapper(diagnoses.drop("chapter"), lookup)
    return with_unknown_chapter(diagnoses)


def patients_per_chapter(diagnoses: DataFrame, lookup: DataFrame | None) -> DataFrame:
    """Return the exact number of distinct patients in each chapter."""
    return (
        with_chapter(diagnoses.select("patient_id", "icd10_code"), lookup)
        .filter(col("chapter").isNotNull())
        .groupBy("chapter")
        .agg(count_distinct("patient_id").alias("patient_count"))
    )


def diagnosis_frequency(
    diagnoses: DataFrame, lookup: DataFrame | None, top_n: int = TOP_CHAPTERS
) -> DataFrame:
    """Return the ``top_n`` chapters by descending patient count. ``unknown`` is also ranked."""
    counts = patients_per_chapter(diagnoses, lookup)
    return counts.orderBy(desc("patient_count"), "chapter").limit(top_n)


def aggregate_patient_chapters(diagnoses: DataFrame, lookup: DataFrame) -> DataFrame:
    """Collect each patient's known ``chapters`` into a sorted set, bounded by the lookup size."""
    return (
        with_chapter(diagnoses.select("patient_id", "icd10_code"), lookup)
        .filter(col("chapter") != UNKNOWN)
        .groupBy("patient_id")
        .agg(sort_array(collect_set("chapter")).alias("chapters"))
    )


def compute_chapter_comorbidity(diagnoses: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute ``lift`` (observed / expected co-occurrence) for chapter pairs that share patients.

    Patients with the same set of chapters are pre-aggregated before the pairs are generated.
    """
    profiles = checkpoint(
        aggregate_patient_chapters(diagnoses, lookup).groupBy("chapters").count()
    )
    exploded = profiles.select("*", posexplode("chapters").alias("place", "chapter_a"))
    chapter_counts = exploded.groupBy("chapter_a").agg(
        F.sum("count").alias("patients_a")
    )
    later_chapters = F.slice("chapters", col("place") + 2, size("chapters"))
    total_patients = profiles.agg(F.sum("count").cast("double")).scalar()
    marginal_product = col("patients_a").cast("double") * col("patients_b")
    return (
        exploded.withColumn("chapter_b", explode(later_chapters))
        .groupBy("chapter_a", "chapter_b")
        .agg(F.sum("count").alias("patients_both"))
        .join(chapter_counts, "chapter_a")
        .join(chapter_counts.toDF("chapter_b", "patients_b"), "chapter_b")
        .select("chapter_a", "chapter_b", "patients_a", "patients_b", "patients_both")
        .withColumn("lift", col("patients_both") * total_patients / marginal_product)
    )


def mine_frequent_category_sets(
    diagnoses: DataFrame, min_patients: int = 3, support_denominator: int = 1000
) -> DataFrame:
    """Mine frequent itemsets of diagnosis categories with parallel FP-growth.

    An itemset needs at least ``min_patients`` patients and a support of at least
    ``1 / support_denominator``. A patient's basket is bounded by the number of categories.
    """
    baskets = checkpoint(
        diagnoses.groupBy("patient_id")
        .agg(collect_set(code_category("icd10_code")).alias("items"))
        .filter(size("items") > 0)
        .select("items")
    )
    total_patients = max(baskets.count(), 1)
    min_count = max(min_patients, -(-total_patients // support_denominator))
    # FPGrowth rounds its count threshold up, so subtract 0.5 to guard against floating-point error.
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / total_patients, 1.0),
        numPartitions=get_shuffle_partitions(diagnoses.sparkSession),
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(col("freq") >= min_count)
        .select(
            array_join(sort_array("items"), ",").alias("categories"),
            size("items").alias("set_size"),
            col("freq").alias("patient_count"),
            (col("freq") / total_patients).alias("support"),
        )
    )


def build_chapter_sketches(diagnoses: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of patients per chapter and ``period`` (year or undated)."""
    year = lpad(F.year(parse_date("diagnosis_date")).cast("string"), 4, "0")
    return (
        with_chapter(
            diagnoses.select("patient_id", "icd10_code", "diagnosis_date"), lookup
        ).groupBy("chapter", coalesce(year, lit("undated")).alias("period"))
        # Hash the IDs first because the sketch ignores empty strings.
        .agg(hll_sketch_agg(xxhash64("patient_id"), SKETCH_PRECISION).alias("sketch"))
    )


def estimate_chapter_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per chapter from sketches, by period and over ``all`` periods."""
    overall = sketches.groupBy("chapter").agg(
        lit("all").alias("period"), hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(overall).select(
        "chapter", "period", hll_sketch_estimate("sketch").alias("patient_estimate")
    )

"""Genomics operators: variant call filtering and reports on the filtered calls."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    broadcast,
    call_function,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)

from wardlake.functions.parsing import coerce_column
from wardlake.functions.text import folded, or_unknown, title_cased
from wardlake.scaling.joins import broadcast_if_small
from wardlake.scaling.quantiles import quantiles, value_counts
from wardlake.scaling.scratch import checkpoint
from wardlake.schemas import DOUBLE, LONG

# A call is reliable only if it strictly exceeds both thresholds.
MIN_READ_DEPTH = 10
MIN_ALLELE_FREQUENCY = 0.2
PATHOGENIC_LABELS = ("Pathogenic", "Likely Pathogenic")
BENIGN_LABELS = ("Benign", "Likely Benign")

ALLELE_COLUMNS = ("gene", "locus", "ref_allele", "alt_allele")


def match_significance_label(labels: tuple[str, ...]) -> Column:
    """Return the label that matches ``clinical_significance`` case-insensitively, or null."""
    label_map = create_map(
        *(lit(text) for label in labels for text in (label.lower(), label))
    )
    return label_map[folded("clinical_significance")]


def cast_call_metrics(variants: DataFrame) -> DataFrame:
    """Cast allele frequency and read depth to numeric types, as they may arrive as strings."""
    return variants.withColumns(
        {
            "allele_frequency": coerce_column(variants, "allele_frequency", DOUBLE),
            "read_depth": coerce_column(variants, "read_depth", LONG),
        }
    )


def filter_reliable_calls(
    variants: DataFrame,
    min_depth: int = MIN_READ_DEPTH,
    min_frequency: float = MIN_ALLELE_FREQUENCY,
) -> DataFrame:
    """Keep cleaned calls that exceed the read depth and allele frequency thresholds.

    There is no upper bound. Calls with a null in either metric are dropped.
    """
    return cast_call_metrics(variants).filter(
        (col("read_depth") > min_depth) & (col("allele_frequency") > min_frequency)
    )


def filter_pathogenic_calls(variants: DataFrame) -> DataFrame:
    """Keep pathogenic and likely pathogenic calls and normalize their significance label."""
    labelled = variants.withColumn(
        "clinical_significance", match_significance_label(PATHOGENIC_LABELS)
    )
    return labelled.filter(col("clinical_significance").isNotNull())


def filter_genomics(
    variants: DataFrame,
    min_depth: int = MIN_READ_DEPTH,
    min_frequency: float = MIN_ALLELE_FREQUENCY,
) -> DataFrame:
    """Keep reliable calls that are pathogenic or likely pathogenic."""
    return filter_pathogenic_calls(
        filter_reliable_calls(variants, min_depth, min_frequency)
    )


def count_significance_labels(variants: DataFrame) -> DataFrame:
    """Count calls per raw significance label and flag the labels accepted as pathogenic."""
    counts = variants.groupBy("clinical_significance").count()
    return counts.select(
        col("clinical_significance").alias("spelling"),
        title_cased("clinical_significance").alias("standard_spelling"),
        match_significance_label(PATHOGENIC_LABELS).isNotNull().alias("is_pathogenic"),
        col("count").alias("variant_count"),
    )


def gene_statistics(filtered_calls: DataFrame, top_n: int | None = None) -> DataFrame:
    """Compute the call count, mean allele frequency and exact quartiles per gene.

    If ``top_n`` is set, only that many genes with the most calls are included.
    """
    counts = value_counts(filtered_calls, ["gene"], "allele_frequency")
    call_count = F.sum("occurrences")
    gene_stats = counts.groupBy("gene").agg(
        call_count.alias("variant_count"),
        (F.sum(col("value") * col("occurrences")) / call_count).alias(
            "mean_allele_frequency"
        ),
    )
    if top_n is not None:
        gene_stats = checkpoint(
            gene_stats.orderBy(desc("variant_count"), "gene").limit(top_n)
        )
        counts = counts.join(broadcast(gene_stats), "gene", "left_semi")
    quartiles = {"allele_frequency_25th": 0.25, "allele_frequency_75th": 0.75}
    return gene_stats.join(quantiles(counts, ["gene"], quartiles), "gene")


def variant_hotspots(filtered_calls: DataFrame, top_n: int = 5) -> DataFrame:
    """Return statistics for the ``top_n`` genes by descending call count."""
    return (
        gene_statistics(filtered_calls, top_n)
        .orderBy(desc("variant_count"), "gene")
        .limit(top_n)
    )


def carriers_by_cancer(filtered_calls: DataFrame, gene_lookup: DataFrame) -> DataFrame:
    """Count genes, calls and carriers per cancer, grouping unmatched genes under ``unknown``."""
    cancers = gene_lookup.select(
        "gene",
        explode(array_distinct(array_compact("associated_cancers"))).alias("cancer"),
    )
    return (
        filtered_calls.join(broadcast_if_small(cancers), "gene", "left")
        .groupBy(or_unknown("cancer").alias("cancer"))
        .agg(
            count_distinct("gene").alias("gene_count"),
            count("*").alias("variant_count"),
            count_distinct("patient_id").alias("patient_count"),
        )
    )


def find_recurrent_alleles(
    filtered_calls: DataFrame, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find alleles that make up at least ``min_support`` of calls, using a frequent-items sketch.

    Memory use is independent of allele cardinality. The count error is at most ``tolerance / 2``
    times the total call count, so the result includes every allele that reaches ``min_support``
    and none below ``min_support - tolerance``.
    """
    alleles = filtered_calls.filter(col("locus").isNotNull()).select(*ALLELE_COLUMNS)
    # The sketch's error is at most 3.5 / max_items_tracked times the row count.
    max_items_tracked = math.ceil(3.5 / (tolerance / 2))
    top_k = math.ceil(1 / (min_support - tolerance))
    frequent_items = call_function(
        "approx_top_k",
        to_json(struct(*ALLELE_COLUMNS)),
        lit(top_k),
        lit(max_items_tracked),
    )
    return (
        alleles.agg(frequent_items.alias("frequent"), count("*").alias("total_calls"))
        .select(inline("frequent"), "total_calls")
        .filter(col("count") >= (min_support - tolerance / 2) * col("total_calls"))
        .withColumn("allele", from_json("item", alleles.schema))
        .select("allele.*", col("count").alias("call_estimate"), "total_calls")
    )

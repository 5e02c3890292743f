"""Jobs that filter and analyze variant calls."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs.inputs import Inputs
from wardlake.operators import anomalies, genomics
from wardlake.plans import outputs
from wardlake.schemas import GENES, VARIANTS
from wardlake.storage.lake import Lake


def filter_genomics(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the reliable variant calls that are pathogenic or likely pathogenic."""
    return outputs.GENOMICS.store(
        Lake(spark, lake_root), Inputs(spark, data_dir).retained()
    )


def filter_reliable_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls with sufficient read depth and signal, regardless of clinical significance."""
    return genomics.filter_reliable_calls(Inputs(spark, data_dir).events(VARIANTS))


def filter_pathogenic_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pathogenic and likely pathogenic calls, including low-quality ones to resequence."""
    return genomics.filter_pathogenic_calls(Inputs(spark, data_dir).events(VARIANTS))


def list_significance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the significance labels labs use, to identify pathogenic ones that the filter misses."""
    return genomics.count_significance_labels(Inputs(spark, data_dir).events(VARIANTS))


def compute_gene_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute allele frequency statistics for every gene with a retained call."""
    return genomics.gene_statistics(Inputs(spark, data_dir).retained())


def variant_hotspots(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write allele frequency statistics for the five genes with the most retained calls."""
    hotspots_df = genomics.variant_hotspots(Inputs(spark, data_dir).retained())
    return outputs.VARIANT_HOTSPOTS.store(Lake(spark, lake_root), hotspots_df)


def flag_unfiltered_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invalid allele frequencies and read depths in all calls, before quality filtering."""
    flagged_df = anomalies.inconsistent_variants(
        Inputs(spark, data_dir).events(VARIANTS)
    )
    return flagged_df.select(
        "record_id",
        "patient_id",
        "allele_frequency",
        "read_depth",
        "anomaly_type",
        "reason",
    )


def count_carriers_by_cancer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count carriers of retained variants by the cancer types associated with their genes."""
    data = Inputs(spark, data_dir)
    return genomics.carriers_by_cancer(data.retained(), data.raw(GENES))


def approx_recurrent_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent alleles (heavy hitters) in retained calls without counting every rare one."""
    return genomics.find_recurrent_alleles(Inputs(spark, data_dir).retained())

"""Jobs that build or catalogue a lake."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs.inputs import Inputs
from wardlake.operators.labs import refine_labs
from wardlake.plans import lake_build, outputs
from wardlake.scaling.frames import run_concurrently
from wardlake.schemas import CLINICAL_DATASETS, LABS
from wardlake.storage.lake import REFINED, Lake
from wardlake.storage.manifest import reconcile_tables, write_manifest


def build_lake(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build all three zones from the six clinical tables and return per-table counts."""
    lookups = Inputs(spark, data_dir).lookups
    build_result = lake_build.build_lake(
        data_dir, lookups, Lake(spark, lake_root), CLINICAL_DATASETS
    )
    return build_result.inventory().drop("action")


def build_lake_from_deliveries(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build all three zones from the landing directory and return per-table counts."""
    data = Inputs(spark, data_dir)
    lake = Lake(spark, lake_root)
    build_result = lake_build.build_lake_from_deliveries(
        data.landing, data.lookups, lake
    )
    return build_result.inventory().drop("action")


def build_refined_zone_manifest(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the core refined tables and their file manifest, and return a manifest summary."""
    data = Inputs(spark, data_dir)
    lake = Lake(spark, lake_root)
    tables = {
        outputs.PATIENTS: data.patients,
        outputs.GENOMICS: data.retained(),
        outputs.LAB_RESULTS: refine_labs(data.events(LABS)),
    }
    run_concurrently(spark, lambda output: output.store(lake, tables[output]), tables)
    write_manifest(lake, REFINED)
    return reconcile_tables(lake, REFINED, outputs.LAB_RESULTS.partition_by)

"""Write validated datasets and quarantine the rows that fail validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from wardlake.operators.validation import ACCEPTED, with_validation_outcome
from wardlake.scaling.frames import (
    run_concurrently,
    union_by_name,
    filter_without_pushdown,
)
from wardlake.storage.lake import QUARANTINE, REFINED, Lake


def validate_and_quarantine(datasets: Mapping[str, DataFrame], lake: Lake) -> DataFrame:
    """Write accepted rows to the refined zone and rejected rows, with their outcome, to quarantine.

    Row values are not modified. All schemas are validated before anything is written. Returns the
    number of rows written per dataset and outcome.
    """
    validated_dfs = {
        name: with_validation_outcome(name, df) for name, df in datasets.items()
    }
    is_accepted = col("outcome") == ACCEPTED

    def write_target(target: tuple[str, str]) -> DataFrame:
        zone, name = target
        if zone == QUARANTINE:
            written_df = lake.write(
                zone, name, filter_without_pushdown(validated_dfs[name], ~is_accepted)
            )
        else:
            accepted_df = filter_without_pushdown(
                validated_dfs[name], is_accepted
            ).drop("outcome")
            written_df = lake.write(zone, f"{ACCEPTED}/{name}", accepted_df)
            written_df = written_df.withColumn("outcome", lit(ACCEPTED))
        return written_df.select(lit(name).alias("dataset"), "outcome")

    targets = [(zone, name) for name in validated_dfs for zone in (REFINED, QUARANTINE)]
    outcomes_df = union_by_name(
        run_concurrently(lake.spark, write_target, targets).values()
    )
    return outcomes_df.groupBy("dataset", "outcome").agg(count("*").alias("row_count"))

"""Tables maintained by incremental upserts. Results are independent of batch order."""

import operator
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from wardlake.operators.labs import refine_labs
from wardlake.operators.patients import (
    MASTER_COLUMNS,
    registration_rank,
    registrations,
    deduplicate_registrations,
)
from wardlake.scaling.ordering import last_per_key
from wardlake.schemas import STRING, TIMESTAMP_NTZ, LONG, make_struct_type
from wardlake.storage.batches import KeyedTable
from wardlake.storage.lake import REFINED, Lake


class PatientMaster:
    """Patient master table, updated incrementally without rereading earlier registrations.

    Each row stores its source dataset and arrival time, so incoming rows can be ranked against it.
    """

    _SCHEMA = make_struct_type(
        **dict.fromkeys(MASTER_COLUMNS, STRING),
        dataset=STRING,
        received_at=TIMESTAMP_NTZ
    )

    def __init__(self, lake: Lake):
        self._table = KeyedTable(
            lake.path(REFINED, "patient_master"), self._SCHEMA, ["patient_id"]
        )

    def merge(self, datasets: Mapping[str, DataFrame]) -> None:
        """Upsert raw patient datasets, replacing a row only if the new one takes precedence."""
        updates_df = deduplicate_registrations(registrations(datasets))
        self._table.merge(updates_df, registration_rank(), beats=operator.lt)

    def read(self) -> DataFrame:
        """Return the patient master as of the last completed merge."""
        return self._table.read().select(*MASTER_COLUMNS)


def with_merge_action(master_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Label each master row as inserted, updated or unchanged relative to a previous snapshot."""
    row_struct = struct(*MASTER_COLUMNS)
    action = when(isnull("before"), "inserted").when(
        row_struct == col("before"), "unchanged"
    )
    before_df = previous_df.select("patient_id", row_struct.alias("before"))
    return master_df.join(before_df, "patient_id", "left").select(
        *MASTER_COLUMNS, action.otherwise("updated").alias("action")
    )


class CurrentLabResults:
    """Latest version of each lab result. Values are stored as strings and used as a tiebreaker."""

    _SCHEMA = make_struct_type(
        record_id=LONG,
        patient_id=STRING,
        test_name=STRING,
        test_value=STRING,
        collection_date=STRING,
        received_at=TIMESTAMP_NTZ,
    )
    _VERSION_ORDER = (
        "received_at",
        "test_value",
        "patient_id",
        "test_name",
        "collection_date",
    )

    def __init__(self, lake: Lake):
        table_path = lake.path(REFINED, "current_lab_results")
        self._table = KeyedTable(table_path, self._SCHEMA, ["record_id"])

    def merge(self, labs_df: DataFrame) -> None:
        """Upsert null-filled lab rows, inserting new results and replacing corrected ones."""
        version = struct(*self._VERSION_ORDER)
        latest_df = last_per_key(
            labs_df.select(*self._SCHEMA.names), ["record_id"], version
        )
        self._table.merge(latest_df, version, beats=operator.gt)

    def read(self) -> DataFrame:
        """Return the current results with their values parsed as numbers."""
        return refine_labs(self._table.read())

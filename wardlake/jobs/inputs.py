"""Raw and cleaned input tables that jobs load from a data directory."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, octet_length, sha2, when

from wardlake import schemas
from wardlake.operators.cleaning import deduplicate_rows, prepare_events
from wardlake.operators.cohorts import high_risk_patients
from wardlake.operators.genomics import filter_genomics
from wardlake.operators.labs import readings
from wardlake.operators.patients import registrations, unify_patients
from wardlake.plans.outputs import Lookups
from wardlake.scaling.frames import run_concurrently
from wardlake.sources.folder import read_parquet

_DIGEST_LENGTH = 64


class Inputs:
    """Lazy loader for a directory that stores each table as ``NAME.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """Return a raw table, loading it on first access."""
        if name not in self._opened:
            self._opened[name] = read_parquet(
                self._spark, f"{self._data_dir}/{name}.parquet"
            )
        return self._opened[name]

    def raw_tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load raw tables concurrently and return them keyed by name."""
        return run_concurrently(self._spark, self.raw, names)

    def events(self, name: str, keep_repeats: bool = False) -> DataFrame:
        """Return a cleaned event table.

        Set ``keep_repeats`` to skip the deduplication shuffle when duplicates do not matter.
        """
        events_df = prepare_events(self.raw(name))
        return events_df if keep_repeats else deduplicate_rows(events_df)

    def event_tables(self, keep_repeats: bool = False) -> dict[str, DataFrame]:
        """Return the four cleaned event tables, keyed by name."""
        raw_dfs = self.raw_tables(schemas.EVENT_DATASETS)
        return {name: self.events(name, keep_repeats) for name in raw_dfs}

    def readings(self, keep_repeats: bool = False) -> DataFrame:
        """Return the lab results parsed for analysis, without the ``note`` column.

        Notes are only needed for deduplication, so long ones are hashed to reduce shuffle size.
        """
        labs_df = self.events(schemas.LABS, keep_repeats=True)
        if "note" in labs_df.columns:
            digest = when(octet_length("note") >= _DIGEST_LENGTH, sha2("note", 256))
            labs_df = labs_df.withColumn("note", coalesce(digest, "note"))
        return readings(
            (labs_df if keep_repeats else deduplicate_rows(labs_df)).drop("note")
        )

    def retained(self, keep_repeats: bool = False) -> DataFrame:
        """Return the pathogenic variant calls that pass the quality filters."""
        return filter_genomics(self.events(schemas.VARIANTS, keep_repeats))

    def registrations(self, *extra_columns: str) -> DataFrame:
        """Return all sites' registrations with the patient master columns and ``extra_columns``."""
        return registrations(self.raw_tables(schemas.PATIENT_DATASETS), extra_columns)

    @cached_property
    def patients(self) -> DataFrame:
        """The patient master table."""
        return unify_patients(self.raw_tables(schemas.PATIENT_DATASETS))

    @cached_property
    def cohort(self) -> DataFrame:
        """The high-risk cohort."""
        readings_df = self.readings(keep_repeats=True)
        variants_df = self.retained(keep_repeats=True)
        return high_risk_patients(readings_df, variants_df)

    @property
    def limits(self) -> DataFrame:
        """The lab limits lookup table."""
        return self.raw(schemas.LAB_LIMITS)

    @property
    def chapters(self) -> DataFrame:
        """The lookup table that maps code ranges to diagnosis chapters."""
        return self.raw(schemas.CHAPTER_RANGES)

    @property
    def lookups(self) -> Lookups:
        """The lookup tables needed to build the lake."""
        return Lookups(self.limits, self.chapters)

    @property
    def landing(self) -> DataFrame:
        """The table of files in the landing directory."""
        return self.raw(schemas.LANDING_FILES)

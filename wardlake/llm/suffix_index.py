"""An incremental, log-structured index of suffix arrays.

Each batch of documents gets a sparse suffix array (:mod:`.suffixes`), which is merge-joined
against the existing levels and then added as a new level. Levels with equal batch counts are
merged, so ``n`` batches produce about ``log2(n)`` levels and each suffix is rewritten about that
many times (Bentley and Saxe, "Decomposable Searching Problems", 1980).

A level is a bucketed table sorted by the leading bytes of its suffixes. Only the new batch is
shuffled: scans and merges read the levels bucket by bucket.
"""

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, isnull

from wardlake.llm.rows import (
    KEY_FIELD,
    fields_to_arrow_schema,
    split_batches_by_size,
    document_key,
    get_text_bytes,
)
from wardlake.llm.staging import COMPACT_WRITE_SETTINGS, overridden, store
from wardlake.llm.suffixes import (
    iter_anchored_runs,
    combine_duplicate_segments,
    get_sort_depth,
)
from wardlake.scaling.frames import union_by_name
from wardlake.scaling.settings import get_shuffle_partitions
from wardlake.storage.paths import StoragePath

RUN_COLUMNS = ("key", "first", "last")
RUN_FIELDS = f"{KEY_FIELD}, first int, last int"

_SUFFIX_FIELDS = f"{RUN_FIELDS}, head binary"
# Each bucket is a single sorted file, so sort-merge joins can skip the sort.
_SORTED_SCAN_SETTINGS = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class SuffixIndex:
    """A single-writer index in ``folder`` for repeated substrings of at least ``window`` bytes.

    Resumes an existing index if there is one. A batch is committed only after all its tables are
    written, so a failed add can be retried. Superseded levels stay on disk until an operator
    removes them.
    """

    def __init__(self, spark: SparkSession, folder: str, window: int = 400):
        if window < 2:
            raise ValueError("A repeat must be at least two bytes long.")
        self.spark, self.window = spark, window
        self._folder = StoragePath(spark, folder)
        self._state = {
            "window": window,
            "buckets": get_shuffle_partitions(spark),
            "levels": [],
            "found": [],
        }
        if state_files := self._folder.glob("state-*.json"):
            self._state = json.loads((self._folder / state_files[-1]).read_text())
        if self._state["window"] != window:
            raise ValueError(
                f"{folder} indexes repeats of {self._state['window']} bytes."
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [level["batches"] for level in self._state["levels"]]

    def levels(self) -> list[DataFrame]:
        """Return a DataFrame of suffixes for each level, oldest first."""
        return [*map(self._read_level, self._state["levels"])]

    def add(self, docs: DataFrame) -> None:
        """Index a batch and record matches within it and against earlier batches."""
        with overridden(self.spark, COMPACT_WRITE_SETTINGS | _SORTED_SCAN_SETTINGS):
            levels = self._merged(self._state["levels"])
            suffixes = store(_extract_anchored_suffixes(docs, self.window))
            new_level = self._write_level(
                suffixes.dropna(subset="head").repartition(
                    self._state["buckets"], "head"
                ),
                1,
            )
            matched_runs = merge_scan(
                self._read_level(new_level), [*map(self._read_level, levels)]
            )
            matches_dir = f"matches-{uuid.uuid4().hex}"
            matched_runs.union(
                suffixes.filter(isnull("head")).select(*RUN_COLUMNS)
            ).write.parquet(str(self._folder / matches_dir))
        self._save(
            {
                "levels": [*levels, new_level],
                "found": [*self._state["found"], matches_dir],
            }
        )

    def matches(self) -> DataFrame:
        """Return runs of window starts, ``first`` to ``last``, whose anchor's leading bytes repeat.

        The runs cover every repeated window across all batches and may overlap.
        """
        paths = [str(self._folder / name) for name in self._state["found"]]
        return self.spark.read.schema(RUN_FIELDS).parquet(*paths)

    def _merged(self, levels: list[dict]) -> list[dict]:
        """Compact equal-sized levels. Deferred until the next batch, which is the first to benefit."""
        while len(levels) > 1 and levels[-1]["batches"] == levels[-2]["batches"]:
            merged_suffixes = merge_levels(
                [*map(self._read_level, levels[-2:])], self._state["buckets"]
            )
            levels = [
                *levels[:-2],
                self._write_level(merged_suffixes, 2 * levels[-1]["batches"]),
            ]
        return levels

    def _write_level(self, suffixes: DataFrame, n_batches: int) -> dict:
        name = f"level_{uuid.uuid4().hex}"
        writer = suffixes.write.bucketBy(self._state["buckets"], "head").sortBy("head")
        writer.saveAsTable(name, format="parquet", path=str(self._folder / name))
        self.spark.sql(f"DROP TABLE {name}")
        return {"name": name, "batches": n_batches}

    def _read_level(self, level: dict) -> DataFrame:
        """Read a level as a bucketed table through a temporary catalog entry.

        Spark only gets bucketing metadata from the catalog. The DataFrame remains valid after the
        entry is dropped.
        """
        name = f"level_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {name} ({_SUFFIX_FIELDS}) USING parquet"
            f" CLUSTERED BY (head) SORTED BY (head) INTO {self._state['buckets']} BUCKETS"
            " LOCATION {path}",
            path=str(self._folder / level["name"]),
        )
        try:
            return self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def _save(self, changes: dict) -> None:
        state = self._state | changes
        temp_path = self._folder / f"draft-{uuid.uuid4().hex}"
        temp_path.write_text(json.dumps(state))
        temp_path.move_to(self._folder / f"state-{len(state['found']):09d}.json")
        self._state = state


def merge_scan(new_level: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return the runs of suffixes that match within ``new_level`` or between it and ``levels``."""
    occurrence_count = count("*").over(Window.partitionBy("head"))
    matches = [
        new_level.withColumn("equals", occurrence_count).filter(col("equals") > 1)
    ]
    for level in levels:
        matches.append(new_level.join(level.hint("merge"), "head", "left_semi"))
        matches.append(level.join(new_level.hint("merge"), "head", "left_semi"))
    return union_by_name(suffixes.select(*RUN_COLUMNS) for suffixes in matches)


def merge_levels(levels: list[DataFrame], buckets: int) -> DataFrame:
    """Union levels and deduplicate by ``head``, as duplicates are already recorded as matches."""
    return union_by_name(levels).repartition(buckets, "head").dropDuplicates(["head"])


def _extract_anchored_suffixes(docs: DataFrame, window: int) -> DataFrame:
    """Extract the leading bytes at each anchor. A null ``head`` marks a run matched map-side."""
    schema = fields_to_arrow_schema(_SUFFIX_FIELDS)
    depth = get_sort_depth(window)

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (
                text
                for chunk in split_batches_by_size([batch], "text")
                for text in get_text_bytes(chunk)
            )
            suffixes = (
                (row_index, first, last, text[anchor : anchor + depth])
                for row_index, text in enumerate(texts)
                for anchor, first, last in iter_anchored_runs(text, window)
            )
            yield from combine_duplicate_segments(suffixes, batch["key"], schema)

    keyed_docs = docs.select(document_key().alias("key"), "text")
    return keyed_docs.mapInArrow(extract_suffixes, _SUFFIX_FIELDS)

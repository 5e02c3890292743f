"""Helpers for building small synthetic corpora, with edge cases every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators also use, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "record",
    "found",
    "runs",
    "size",
    "kept",
    "score",
    "n_tokens",
    "copy",
    "a.b",
)

_SYLLABLES = "ba de ki lo mu ne pi ro su ta vé wö za chi".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no long passage with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return edge cases: nulls, empty, blank and very long texts, and duplicate ids and rows."""
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\r\n\x0b\x0c", "a"),
        (9004, "one", "b"),
        (9005, generate_text(9005, 40_000), "b"),
        (9006, generate_text(9006, 90), None),
        (9006, generate_text(9006, 90), None),
        (9007, generate_text(9007, 30), "a"),
        (9007, generate_text(9008, 30), "a"),
        (None, generate_text(9009, 30), "b"),
        (None, None, None),
        (9010, "ÉΣ İ\u00a0e\u0301 \x00 \x1f 😀 漢字\u2028it's <|endoftext|> 12", "É"),
    ]


def create_test_df(
    spark: SparkSession, rows: list[tuple], schema: str = SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    return spark.createDataFrame(rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def find_components(num_nodes: int, edges: list[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return components


def get_min_id(ids: object) -> int | None:
    """Return the smallest non-null id, or None if there is none."""
    return min((value for value in ids if value is not None), default=None)

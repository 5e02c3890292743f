"""Tests for duplicate candidate detection on large sets of highly similar synthetic names."""

from collections import Counter
from random import Random
from string import ascii_lowercase

import duckdb
import pyarrow as pa
from pyspark.sql.functions import struct

from tests.support import collect_multiset
from wardlake.operators import identity


def make_patient_table(surnames):
    shared_fields = {"first_name": "ana", "birth_date": "1900-01-01"}
    return pa.Table.from_pylist(
        [
            {"patient_id": f"P{i:05d}", "last_name": name} | shared_fields
            for i, name in enumerate(surnames)
        ]
    )


def test_common_prefix_or_suffix_does_not_cause_all_pairs_comparison(spark):
    rng = Random(0)
    random_names = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(4000)]
    surnames = [f"fernandez de {name}" for name in random_names[::2]]
    surnames += [f"{name} de fernandez" for name in random_names[1::2]]
    details_df = identity.normalize_patient_details(
        spark.createDataFrame(make_patient_table(surnames))
    )
    people_df = details_df.select(struct(*identity.PERSON_COLUMNS).alias("person"))
    assert identity.generate_candidate_pairs(people_df).count() < len(surnames)


def test_candidates_match_brute_force_for_similar_names_of_any_length(spark):
    rng = Random(1)

    def generate_affix():
        return "".join(rng.choices("abc", k=rng.randint(0, 6)))

    stems = [
        "".join(rng.choices(ascii_lowercase, k=length)) for length in (12, 30, 59, 300)
    ]
    table = make_patient_table(
        [
            generate_affix() + stem + generate_affix()
            for stem in stems
            for _ in range(120)
        ]
    )
    expected = duckdb.from_arrow(table).query(
        "people",
        """
        SELECT a.patient_id, b.patient_id, levenshtein(a.last_name, b.last_name) AS edits
        FROM people AS a JOIN people AS b ON a.patient_id < b.patient_id
        WHERE abs(length(a.last_name) - length(b.last_name)) <= 2 AND edits <= 2
        """,
    )
    actual = identity.find_duplicate_candidates(spark.createDataFrame(table))
    assert collect_multiset(actual) == Counter(expected.fetchall())

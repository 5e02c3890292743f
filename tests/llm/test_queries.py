"""Tests for corpus jobs on sample tables, against reference implementations and held-out labels."""

import hashlib
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.test_jaccard import brute_force_near_duplicates
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.llm.test_rules import METRIC_COLUMNS, compute_expected_metrics
from tests.support import assert_tables_equal, collect_multiset, open_database
from wardlake.llm import queries


def sha256_hex(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return list(zip(table["doc_id"], table["text"]))


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold", "accuracy"),
    [
        (queries.quality_scores, "quality", 4, 2, 0.97),
        (queries.toxicity_scores, "toxic", 5, 0, 0.95),
    ],
)
def test_classifiers_meet_accuracy_threshold_on_held_out_labels(
    spark, sample_dir, texts, job, label, folds, fold, accuracy
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels[label]))
    rows = job(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    is_correct = [
        r.predicted == true_labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert sum(is_correct) >= accuracy * len(is_correct)


def test_url_rules_match_reference_sql(spark, sample_dir):
    expected = open_database(sample_dir).sql(queries.URL_VERDICTS_SQL).to_arrow_table()
    assert_tables_equal(
        queries.evaluate_url_rules(spark, sample_dir).toArrow(), expected
    )


def test_quality_rules(spark, sample_dir, texts):
    actual = collect_multiset(
        queries.quality_rules(spark, sample_dir), "doc_id", *METRIC_COLUMNS
    )
    assert actual == Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in texts
    )


def test_near_duplicates(spark, sample_dir, texts):
    assert collect_multiset(
        queries.near_duplicates(spark, sample_dir).drop("kept")
    ) == brute_force_near_duplicates(texts)


def test_repeated_passages(spark, sample_dir, texts):
    assert collect_multiset(queries.repeated_passages(spark, sample_dir)) == Counter(
        (
            doc_id,
            num_bytes,
            num_bytes - len(kept_bytes),
            num_spans,
            sha256_hex(kept_bytes),
        )
        for doc_id, num_bytes, num_spans, kept_bytes in brute_force_remove_repeats(
            texts, 400
        )
    )


def test_bpe_round_trip(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.BPE_FILE))
    expected = Counter()
    for doc_id, text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected[
            doc_id,
            len(ids),
            sha256_hex(struct.pack(f"<{len(ids)}I", *ids)),
            sha256_hex(decoded),
        ] += 1
    assert collect_multiset(queries.bpe_round_trip(spark, sample_dir)) == expected

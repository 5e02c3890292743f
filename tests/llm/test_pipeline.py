"""Tests for each stage of the corpus pipeline."""

from collections import Counter

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    replace_random_words,
    create_test_df,
    make_edge_case_rows,
    generate_text,
)
from wardlake.llm.queries import BPE_FILE, get_tokenizer_path
from wardlake.llm.staging import store


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text(500, 90)
    rows = [
        (i, f"{generate_text(i, 200)}\nAll rights reserved", "abc"[i % 3])
        for i in range(30)
    ]
    rows += [
        (40, generate_text(0, 200), "a"),
        (41, replace_random_words(generate_text(1, 200), 0, 2), "b"),
    ]
    rows += [(i, f"{generate_text(i, 150)}<{i}>{passage}", "c") for i in (50, 51)]
    rows += [(52, passage, "c"), (60, "spam " * 100, "a")]
    docs = create_test_df(spark, rows + make_edge_case_rows()).withColumn(
        "n_chars", lit(None).cast("bigint")
    )
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, "unused"))
        outputs[name] = docs.collect()
    ids = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }

    retained_ids = Counter([*range(30), 50, 51, 9005, 9006, 9007, 9007, None])
    assert ids["quality_rules"] == retained_ids + Counter([40, 41, 52, 9006])
    assert ids["near_duplicates"] == retained_ids + Counter([52])
    assert ids["repeated_passages"] == retained_ids
    texts = {row.doc_id: row.text for row in outputs["repeated_passages"]}
    assert (
        texts[3] == generate_text(3, 200)
        and texts[50] == f"{generate_text(50, 150)}<50"
    )

    mixed_word_count, unmixed_word_count = (
        sum(len(row.text.split()) for row in outputs[name])
        for name in ("source_mix", "repeated_passages")
    )
    assert (
        abs(mixed_word_count - 1.5 * unmixed_word_count) <= 256
        and ids["source_mix"] <= retained_ids + retained_ids
    )
    assert all(
        (row.n_chars, row.kept) == (len(row.text), "extra")
        for row in outputs["source_mix"]
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BPE_FILE))
    expected = sorted(tokenizer.encode(row.text).ids for row in outputs["source_mix"])
    assert sorted(row.token_ids for row in outputs["bpe_tokens"]) == expected


def test_removes_repeats_over_fifty_words_below_byte_threshold(spark):
    long = generate_text(600, 51)
    short = generate_text(601, 50)
    assert len(long.encode()) < 390
    rows = [(i, f"{i}a{i} {long} {i}b{i} {short} {i}c{i}", "a") for i in (1, 2)]
    actual = corpus_pipeline.remove_repeated_passages(
        spark, create_test_df(spark, rows), "unused"
    ).collect()
    assert {row.doc_id: row.text for row in actual} == {
        i: f"{i}a{i}  {i}b{i} {short} {i}c{i}" for i in (1, 2)
    }


def test_deduplication_stages_handle_unfiltered_edge_cases(spark):
    docs = create_test_df(spark, make_edge_case_rows())
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "unused").count() == 11
    assert corpus_pipeline.remove_repeated_passages(spark, docs, "unused").count() == 10


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_test_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 0 and {"doc_id", "token_ids"} <= set(result.columns)

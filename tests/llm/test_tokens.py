"""Tests for BPE encoding and unigram token counts, using the tokenizers library as a reference."""

import json
import random
import struct
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import create_test_df, make_edge_case_rows, generate_text
from tests.support import collect_multiset, values
from wardlake.llm import bpe, unigram
from wardlake.llm.pair_index import GAP, MergeTable
from wardlake.llm.queries import BPE_FILE, PIECE_FILE, get_tokenizer_path

TEXT_FRAGMENTS = [
    "a",
    "the",
    "'s",
    " ",
    "\n",
    "\u00a0",
    "\x1f",
    "\u0301",
    "Σ",
    "<|endoftext|>",
    "▁",
    "!",
]
TEXT_FRAGMENTS += ["The", "'", "re", ".", "é", "à", "7", "\u2028", "\r"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)


@pytest.fixture(scope="module", params=[BPE_FILE, "byte_bpe_50k.json"])
def codecs(request):
    path = get_tokenizer_path(request.param)
    return (
        path,
        bpe.BytePairCodec(Path(path).read_text("utf-8")),
        Tokenizer.from_file(path),
    )


@pytest.fixture(scope="module")
def counters():
    vocabulary = unigram.read_vocabulary(get_tokenizer_path(PIECE_FILE))
    return (
        vocabulary,
        unigram.TokenCounter(vocabulary),
        build_unigram_tokenizer(vocabulary),
    )


def build_unigram_tokenizer(vocabulary: unigram.Vocabulary) -> Tokenizer:
    min_score = min(vocabulary.scores.values())
    reserved_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [
        *((token, min_score) for token in reserved_tokens),
        *vocabulary.scores.items(),
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@settings(max_examples=300, deadline=None, database=None)
@given(TEXT_STRATEGY)
def test_bpe_token_ids_match_reference(codecs, text):
    _, codec, reference = codecs
    ids = reference.encode(text, add_special_tokens=False).ids
    assert codec.encode([text])[0].as_py() == struct.pack(f"<{len(ids)}I", *ids)


def test_whitespace_split_pre_tokenizer_matches_reference():
    token_to_id = {token: i for i, token in enumerate(["a", "b", ".", "b.", "ab"])}
    reference = Tokenizer(models.BPE(token_to_id, [("b", "."), ("a", "b")]))
    reference.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    reference.add_special_tokens(["bba"])
    texts = ["ab. ab abbab", "", ".ab.ab\n"]
    encoded = bpe.BytePairCodec(reference.to_str()).encode(texts).to_pylist()
    assert [np.frombuffer(packed_ids, "<u4").tolist() for packed_ids in encoded] == [
        reference.encode(text).ids for text in texts
    ]


def test_chunk_cache_eviction_preserves_token_ids(codecs, monkeypatch):
    _, codec, reference = codecs
    monkeypatch.setattr(bpe, "_REMEMBERED_CHUNKS", 10)
    for text in (generate_text(seed, 50) + "a" * 5001 for seed in range(3)):
        assert np.frombuffer(codec.encode([text])[0].as_py(), "<u4").tolist() == (
            reference.encode(text, add_special_tokens=False).ids
        )


def test_merges_match_reference_for_any_rank_order():
    def join_with_separators(words):
        return [GAP, *(symbol for word in words for symbol in (*word, GAP))]

    rng = random.Random(0)
    tokens = ["a", "b", "aa", "ab", "ba", "bb", "aba", "aab", "bab", "aaa", "abab"]
    ids = {token: i for i, token in enumerate(tokens)}
    pairs = [
        (left, right) for left in tokens for right in tokens if left + right in ids
    ]
    for _ in range(40):
        rng.shuffle(pairs)
        words = ["".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(30)]
        merges = MergeTable(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        )
        expected = (
            [token.id for token in models.BPE(ids, pairs).tokenize(w)] for w in words
        )
        merged = merges.apply(
            np.array(join_with_separators(map(ids.get, word) for word in words))
        )
        assert merged.tolist() == join_with_separators(expected)


def test_edge_case_round_trip_matches_reference(spark, codecs):
    path, _, reference = codecs
    docs = create_test_df(spark, make_edge_case_rows())
    rows = bpe.round_trip(docs, path).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens, row["a.b"]) == (ids, len(ids), "extra")
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)
        assert path.endswith(BPE_FILE) or row.decoded == (row.text or "")
    decoded_df = bpe.decode(bpe.encode(docs, path, packed=True), path)
    assert values(decoded_df, "decoded") == sorted(row.decoded for row in rows)


def test_decode_skips_invalid_token_ids(spark):
    ids = [(None,), ([],), ([None, -1, 64, 10**6, 65],)]
    encoded_df = spark.createDataFrame(ids, "token_ids array<int>")
    assert values(bpe.decode(encoded_df, get_tokenizer_path(BPE_FILE)), "decoded") == [
        "",
        "",
        "a b",
    ]


def test_rejects_unsupported_tokenizer_option(spark, tmp_path):
    config = json.loads(Path(get_tokenizer_path(BPE_FILE)).read_text("utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="options: dropout"):
        bpe.encode(create_test_df(spark, []), str(tmp_path / "dropout.json"))


@settings(max_examples=300, deadline=None, database=None)
@given(TEXT_STRATEGY)
def test_unigram_count_matches_reference(counters, text):
    _, counter, reference = counters
    assert counter.count(text) == len(reference.encode(text))


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_ties_and_unknown_characters_match_reference(byte_fallback):
    rng = random.Random(1)
    for _ in range(40):
        pieces = ["".join(rng.choices("ab▁é", k=rng.randint(1, 4))) for _ in range(40)]
        vocabulary = unigram.Vocabulary(
            {piece: -1.0 * len(piece) for piece in pieces}, byte_fallback
        )
        counter = unigram.TokenCounter(vocabulary)
        reference = build_unigram_tokenizer(vocabulary)
        for _ in range(30):
            text = "".join(rng.choices("aaabbbé 😀", k=rng.randint(0, 20)))
            assert counter.count(text) == len(reference.encode(text))


def test_count_from_merge_ranks_approximates_sentencepiece(counters):
    reference_ids = SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_FILE)
    ).encode(generate_text(0, 2000))
    assert counters[1].count(generate_text(0, 2000)) == pytest.approx(
        len(reference_ids), rel=0.05
    )


def test_aggregates_edge_case_token_counts_by_source(spark, counters):
    vocabulary, _, reference = counters
    totals = {}
    for _, text, source in make_edge_case_rows():
        doc_count, token_count = totals.get(source, (0, 0))
        totals[source] = doc_count + 1, token_count + len(reference.encode(text or ""))
    counts_df = unigram.count_tokens(
        create_test_df(spark, make_edge_case_rows()), vocabulary
    )
    expected = {(source, *sums): 1 for source, sums in totals.items()}
    assert (
        collect_multiset(unigram.aggregate_token_counts(counts_df, "source"))
        == expected
    )


def test_empty_corpus_returns_no_rows(spark, counters):
    assert (
        bpe.round_trip(
            create_test_df(spark, []), get_tokenizer_path(BPE_FILE)
        ).collect()
        == []
    )
    assert unigram.count_tokens(create_test_df(spark, []), counters[0]).collect() == []

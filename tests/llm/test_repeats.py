"""Tests for repeated passage removal against a brute-force count of all sliding windows."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest

from tests.llm.corpus import (
    replace_random_words,
    create_test_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_executed_plan
from wardlake.llm.repeats import remove_indexed_repeats, remove_repeats
from wardlake.llm.suffix_index import SuffixIndex, merge_levels, merge_scan
from wardlake.llm.suffixes import iter_anchored_runs
from wardlake.llm.word_repeats import find_repeated_word_spans


def brute_force_remove_repeats(rows: list[tuple], window: int) -> Counter:
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    result = Counter()
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\1" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        result[
            row[0],
            len(text),
            sum(is_removed for is_removed, _ in groupby(removal_mask)),
            kept_bytes,
        ] += 1
    return result


def collect_results(df) -> Counter:
    rows = df.collect()
    return Counter(
        (r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept_bytes)) for r in rows
    )


def make_corpus() -> list[tuple]:
    passage = generate_text(1, 100)
    line = generate_text(2, 25)
    ascii_text = generate_text(3, 200).encode("ascii", "ignore").decode()
    texts = [
        *(
            f"{generate_text(10 + i, i * 3)} {passage} {generate_text(50 + i, 70)}"
            for i in range(20)
        ),
        *(
            f"{generate_text(100 + i, 70)}\n{line}\n{generate_text(150 + i, 70)}"
            for i in range(20)
        ),
        *(replace_random_words(generate_text(4, 600), seed, 5) for seed in range(6)),
        *(
            f"{marker}{ascii_text[:400]}{marker} {marker}{ascii_text[500:899]}{marker}"
            for marker in "12"
        ),
        f"{generate_text(5, 90)} between {generate_text(5, 90)}",
        "x" * 400,
        "y" * 401,
        "ab " * 30_000,
        "\0" * 300 + generate_text(6, 80),
        "\0" * 290 + generate_text(6, 15),
    ]
    return [(i, text, "a") for i, text in enumerate(texts)] + make_edge_case_rows()


@pytest.mark.parametrize(("batches", "group_spans"), [(3, 1024), (1, 1)])
def test_repeat_removal_matches_brute_force(spark, batches, group_spans):
    rows = make_corpus()
    result = remove_repeats(
        create_test_df(spark, rows), batches=batches, group_spans=group_spans
    )
    assert collect_results(result) == brute_force_remove_repeats(rows, 400)


def test_repeated_word_spans_match_brute_force(spark):
    rows = [
        *make_corpus(),
        (100, generate_text(7, 51), "a"),
        (101, generate_text(7, 51).replace(" ", "\r\n"), "a"),
    ]
    windows = []
    for doc_id, text, _ in rows:
        words = list(re.finditer(rb"\S+", (text or "").encode()))
        for ngram in (words[i : i + 51] for i in range(len(words) - 50)):
            passage = b" ".join(word[0] for word in ngram)
            windows.append((passage, doc_id, ngram[0].start(), ngram[-1].end()))
    passage_counts = Counter(window[0] for window in windows)
    actual = (
        find_repeated_word_spans(create_test_df(spark, rows), 51)
        .select("key.id", "start", "end")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        window[1:] for window in windows if passage_counts[window[0]] > 1
    )


def test_reopened_index_matches_across_levels_and_merges_equal_sized_levels(
    spark, tmp_path
):
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices("abé", k=i * 3)), "a") for i in range(60)]
    level_sizes = []
    for batch in range(5):
        index = SuffixIndex(spark, str(tmp_path / "it's an index"), window=13)
        index.add(create_test_df(spark, rows[batch::5]))
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    result = remove_indexed_repeats(create_test_df(spark, rows), index, group_spans=30)
    assert collect_results(result) == brute_force_remove_repeats(rows, 13)
    assert not spark.catalog.listTables()
    oldest, newest = index.levels()
    for df in (merge_scan(newest, [oldest]), merge_levels([oldest, newest], buckets=3)):
        assert "Exchange" not in get_executed_plan(df)
    with pytest.raises(ValueError, match="13 bytes"):
        SuffixIndex(spark, str(tmp_path / "it's an index"))


def test_split_multibyte_characters_are_dropped_from_text(spark):
    rows = [(1, "<é" + "abcdefgh" + "é>", "a"), (2, "[©" + "abcdefgh" + "è]", "a")]
    first_row = (
        remove_repeats(create_test_df(spark, rows), window=8, batches=1)
        .sort("doc_id")
        .first()
    )
    assert (first_row.kept_bytes, first_row.kept_text, first_row.runs) == (
        b"<\xc3\xa9>",
        "<>",
        "extra",
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_test_df(spark, []), batches=2).collect() == []


def test_anchors_are_shift_invariant_and_sparse():
    def get_anchor_offsets(text: bytes) -> list[int]:
        runs = iter_anchored_runs(text, 400)
        return [
            anchor - start
            for anchor, first, last in runs
            for start in range(first, last + 1)
        ]

    text = generate_text(7, 20_000).encode()
    assert len(get_anchor_offsets(text)) == len(text) - 399 and get_anchor_offsets(
        text
    )[123:] == get_anchor_offsets(text[123:])
    assert len(list(iter_anchored_runs(text, 400))) < len(text) / 140

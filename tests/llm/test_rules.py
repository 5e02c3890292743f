"""Tests for quality rules, using a pure Python reference and hand-computed cases."""

import random
import re
from collections import Counter

from tests.llm.corpus import (
    replace_random_words,
    create_test_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_multiset, get_executed_plan
from wardlake.llm.rules import RuleThresholds, apply_rules

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_metrics(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a\n", "<b>\r\n"], k=size)) for size in range(80)
    ]
    texts += ["w " * size for size in (7, 8, 9)] + [
        generate_text(1, size) for size in (19, 20)
    ]
    texts += [
        f"{generate_text(2, 15)} {generate_text(3, gap_size)} {generate_text(2, 15)}"
        for gap_size in (69, 70)
    ]
    rows = [
        (i, text, "a") for i, text in enumerate([*texts, "a b\n" * 20_000])
    ] + make_edge_case_rows()
    result = apply_rules(create_test_df(spark, rows))
    assert collect_multiset(result, "doc_id", *METRIC_COLUMNS) == Counter(
        (r[0], *compute_expected_metrics(r[1])) for r in rows
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))


def test_removes_boilerplate_per_host_and_rejects_boilerplate_heavy_documents(spark):
    footer = generate_text(0, 30)
    bodies = {i: generate_text(i, 40) for i in range(1, 40)} | {
        6: generate_text(6, 31),
        7: generate_text(7, 30),
    }
    hosts = dict.fromkeys(range(1, 8), None) | dict.fromkeys(
        range(11, 16), "at the limit"
    )
    rows = [
        (i, f"{bodies[i]}\n\n{footer.title()}, {i}!", host) for i, host in hosts.items()
    ]
    rows += [(i, f"{bodies[20]}\n{footer}", "copies") for i in range(20, 30)]
    rows_by_id = {
        row.doc_id: row for row in apply_rules(create_test_df(spark, rows)).collect()
    }

    assert [i for i in sorted(rows_by_id) if rows_by_id[i].removed_lines] == list(
        range(1, 8)
    )
    assert (rows_by_id[1].removed_lines, rows_by_id[1].n_removed_words) == ([2], 31)
    assert (
        rows_by_id[1].kept_text == bodies[1] + "\n"
        and rows_by_id[11].kept_text == rows_by_id[11].text
    )
    assert [i for i in rows_by_id if not rows_by_id[i].kept] == [7]


def test_removes_same_footer_from_small_and_large_hosts(spark):
    footer = generate_text(5000, 30)
    rows = [
        (i, generate_text(i, 40 if i else 10) + f"\n{footer}" * (i < 6), host)
        for host, size in (("small", 20), ("hot", 1000))
        for i in range(size)
    ]
    result = apply_rules(create_test_df(spark, rows)).where(
        "n_removed_words > 0 OR NOT kept"
    )
    assert collect_multiset(
        result, "source", "doc_id", "n_removed_words", "kept"
    ) == Counter((host, i, 30, i > 0) for host in ("small", "hot") for i in range(6))


def test_removes_only_footer_from_first_near_duplicate(spark):
    def make_near_duplicate(
        seed: int, num_lines: int, edited_lines: set[int], edit_seed: int
    ) -> str:
        lines = [generate_text(seed + i, 60) for i in range(num_lines)]
        return "\n".join(
            replace_random_words(line, edit_seed, i in edited_lines)
            for i, line in enumerate(lines)
        )

    bodies = {i: make_near_duplicate(100, 10, {i % 10}, i) for i in range(12)} | {
        12: make_near_duplicate(100, 10, set(), 0)
    }
    # The last document in this group has enough unique lines that it would be kept as a fragment.
    bodies |= {i: make_near_duplicate(200, 4, {0}, i) for i in range(20, 28)} | {
        28: make_near_duplicate(200, 4, {0, 1, 2}, 1)
    }
    bodies |= {i: generate_text(i, 600) for i in range(30, 36)}
    # These documents share a template but do not overlap enough to be near-duplicates.
    bodies |= {
        i: f"{generate_text(300, 60)}\n{generate_text(i, 25)}" for i in range(40, 48)
    }
    rows = [(i, f"{body}\nAll rights reserved", "a") for i, body in bodies.items()]
    retained_df = apply_rules(create_test_df(spark, rows)).where("kept")
    assert collect_multiset(retained_df, "doc_id", "kept_text") == Counter(
        (i, bodies[i]) for i in (0, 20, 28, *range(30, 36))
    )


def test_counts_removed_words_once_per_duplicate_row_and_overwrites_previous_results(
    spark,
):
    rows = [
        (i, f"a footer\n{generate_text(i, 25)}\na footer", "a")
        for i in (*range(8), 0, 0)
    ]
    previous_result = apply_rules(
        create_test_df(spark, rows), limits=RuleThresholds(max_line_documents=99)
    )
    assert collect_multiset(apply_rules(previous_result), "n_removed_words") == {
        (4,): 10
    }


def test_empty_corpus_returns_no_rows(spark):
    assert apply_rules(create_test_df(spark, [])).collect() == []

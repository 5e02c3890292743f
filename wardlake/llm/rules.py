"""Quality rules: per-document text metrics and cross-document boilerplate detection.

Implemented entirely with built-in Spark functions.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    xxhash64,
    zip_with,
)

from wardlake.functions.columns import quoted_column
from wardlake.llm.rows import (
    WORD_PATTERN,
    document_key,
    evaluate_once,
    text_or_empty,
    with_struct_fields,
    join_results,
    word_count,
)
from wardlake.llm.staging import store
from wardlake.scaling.joins import broadcast_if_small, join_hot_keys

_LINE_KEYS = ["host", "line"]
_SYMBOL_PATTERN = "[#*$%&|<>]"
# Matches any run of non-letters, except a single space, which needs no normalization.
_SEPARATOR_PATTERN = r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]"


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the quality rules. A value exactly at its limit passes."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    # A line in more than this many documents of a host is boilerplate, regardless of host size.
    max_line_documents: int = 5
    min_remaining_percent: int = 50
    # Minimum Jaccard similarity and shingle width for near-duplicates, as in deduplication.
    min_copy_percent: int = 80
    shingle_words: int = 5


def apply_rules(
    docs: DataFrame, host_col: str = "source", limits: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Compute text metrics, remove per-host boilerplate lines, and flag the documents to keep.

    Adds metrics computed on the full text:

    - ``n_words``, ``word_chars`` and ``n_symbols``;
    - ``n_dup_lines``, the number of lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``, the number of words covered by n-grams repeated within the text;
    - ``base_failed``, whether the text has too few words or too many repeated words.

    Also adds the results of applying :func:`find_boilerplate_lines`:

    - ``removed_lines``, the zero-based line positions, and ``n_removed_words``;
    - ``kept_text``, the remaining lines;
    - ``kept``, false if the base checks failed or the remaining word count or share is too low.

    Null and empty texts get zero counts and are rejected. Long texts are not truncated. Null hosts
    and ids are treated as regular values. Duplicate rows get the same result, empty input gives
    empty output, and existing columns with an output name are overwritten. Only the text of
    near-duplicate candidates is shuffled, unless there are too many to broadcast their keys.
    """
    host_name = quoted_column(host_col).cast("string")
    with_metrics = with_struct_fields(
        docs, _compute_text_metrics(text_or_empty(), limits)
    )
    with_boilerplate = join_results(
        with_metrics,
        document_key(host_name),
        find_boilerplate_lines(docs, host_col, limits),
    )
    removed_positions = coalesce("removed_lines", array().cast("array<int>"))

    def join_remaining_lines(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), removed_positions)
        return array_join(transform(positions, lambda i: lines[i]), "\n")

    cleaned_text = evaluate_once(split(text_or_empty(), "\n"), join_remaining_lines)
    too_few_words = _has_too_few_words_left(
        col("n_words"), col("n_removed_words"), limits
    )
    return with_boilerplate.withColumns(
        {
            "removed_lines": removed_positions,
            "n_removed_words": coalesce("n_removed_words", lit(0)),
            "kept_text": when(size(removed_positions) == 0, text_or_empty()).otherwise(
                cleaned_text
            ),
        }
    ).withColumn("kept", ~col("base_failed") & ~too_few_words)


def find_boilerplate_lines(
    docs: DataFrame, host_col: str, limits: RuleThresholds
) -> DataFrame:
    """Return ``key``, ``removed_lines`` and ``n_removed_words`` for documents with boilerplate.

    Lines are compared by a hash of their lowercased letters, so dates, counters and punctuation
    are ignored, and a line without letters is never boilerplate. Exact duplicates count as one
    document and are left to deduplication, which keeps one of them. Near-duplicates inflate each
    other's line frequencies, so :func:`_find_exempt_lines` preserves one for deduplication.
    """
    host_name = quoted_column(host_col).cast("string")
    normalized_line = trim(regexp_replace(lower("line"), _SEPARATOR_PATTERN, " "))
    keyed_docs = docs.select(
        document_key(host_name).alias("key"),
        xxhash64(host_name).alias("host"),
        word_count(col("text")).alias("total"),
        "text",
    )
    lines = store(
        keyed_docs.select(
            "*", posexplode(split("text", "\n")).alias("position", "line")
        )
        .withColumns(
            {"line": xxhash64(normalized_line), "words": word_count(col("line"))}
        )
        .drop("text")
    ).filter(col("line") != xxhash64(lit("")))

    frequent_lines = store(
        lines.groupBy(*_LINE_KEYS)
        .agg(count_distinct("key.print").alias("holders"))
        .filter(col("holders") > limits.max_line_documents)
        .select(*_LINE_KEYS)
    )
    removals = store(
        _aggregate_lines_by_document(
            lines.join(broadcast_if_small(frequent_lines), _LINE_KEYS, "left_semi")
        )
    )
    candidates = _find_candidate_copied_lines(removals, limits)
    if not candidates.isEmpty():
        exempt_lines = _find_exempt_lines(candidates, keyed_docs, limits)
        flagged_lines = removals.select("key", "host", "total", inline("found"))
        removals = store(
            _aggregate_lines_by_document(
                flagged_lines.join(exempt_lines, ["key", "line"], "left_anti")
            )
        )
    return removals.selectExpr(
        "key", "found.position AS removed_lines", "lost AS n_removed_words"
    )


def _aggregate_lines_by_document(lines: DataFrame) -> DataFrame:
    """Collect each document's lines into ``found`` and sum their word counts into ``lost``."""
    return (
        lines.groupBy("key", "host", "total")
        .agg(
            sort_array(collect_set(struct("position", "words", "line"))).alias("found")
        )
        .withColumn("lost", aggregate("found.words", lit(0).cast("bigint"), _add))
    )


def _find_candidate_copied_lines(
    removals: DataFrame, limits: RuleThresholds
) -> DataFrame:
    """Find frequent lines that may be near-duplicate content, with one row per document and line.

    Each line's ``centre`` is its likely original: among the documents left with too few words, the
    one with the most words removed. Footers appear in documents of any length, so a length check
    rules out most of them without comparing texts.
    """
    too_few_words = _has_too_few_words_left(col("total"), col("lost"), limits).alias(
        "depleted"
    )
    doc_lines = removals.select(
        "*", too_few_words, explode(array_distinct("found.line")).alias("line")
    )
    centres = store(
        doc_lines.filter(col("depleted") & (col("total") >= limits.min_words))
        .groupBy(*_LINE_KEYS)
        .agg(
            F.min(struct(-col("lost"), isnull("key.id"), "key", "total")).alias(
                "centre"
            )
        )
        .select(
            *_LINE_KEYS,
            col("centre.key").alias("centre"),
            col("centre.total").alias("usual"),
        )
    )
    doc_lines = doc_lines.join(broadcast_if_small(centres), _LINE_KEYS)
    length_mismatch = greatest("total", "usual") > 2 * least("total", "usual")
    cluster_lines = store(_find_cluster_local_lines(doc_lines, length_mismatch, limits))
    return store(
        doc_lines.join(
            broadcast_if_small(cluster_lines), _LINE_KEYS, "left_semi"
        ).select(*_LINE_KEYS, "key", "centre", "depleted")
    )


def _find_exempt_lines(
    candidates: DataFrame, texts: DataFrame, limits: RuleThresholds
) -> DataFrame:
    """Return the ``key`` and ``line`` of near-duplicate lines exempt from boilerplate removal.

    Among a centre and its near-duplicates, the document with the smallest id that passes the base
    checks is exempt, as is any that would otherwise be kept as a fragment. Lines that are frequent
    among unrelated documents (similarity to the centre below 0.5) are still removed.
    """
    pairs = _count_shingle_overlap(
        candidates.select("key", "centre", "depleted").distinct(), texts, limits
    )
    near_duplicates = pairs.filter(
        100 * col("common") >= limits.min_copy_percent * col("all")
    )
    sort_key = when(col("sound"), struct(isnull("key.id"), "key"))
    representatives = (
        near_duplicates.groupBy("centre")
        .agg(
            F.min(sort_key)["key"].alias("key"),
            bool_or(col("key.print") != col("centre.print")).alias("has_copies"),
        )
        .filter("has_copies")
    )
    exempt_keys = representatives.select("key").union(
        near_duplicates.filter(~col("depleted")).select("key")
    )
    is_unrelated = 2 * col("common") < col("all")
    cluster_lines = store(
        _find_cluster_local_lines(
            candidates.join(pairs, ["key", "centre"]), is_unrelated, limits
        )
    )
    return (
        candidates.join(broadcast_if_small(cluster_lines), _LINE_KEYS, "left_semi")
        .join(exempt_keys, "key", "left_semi")
        .select("key", "line")
    )


def _find_cluster_local_lines(
    doc_lines: DataFrame, is_unrelated: Column, limits: RuleThresholds
) -> DataFrame:
    """Find lines that are no longer frequent when all related documents count as one."""
    return (
        doc_lines.groupBy(*_LINE_KEYS)
        .agg(count_distinct(when(is_unrelated, col("key.print"))).alias("others"))
        .filter(col("others") + 1 <= limits.max_line_documents)
        .select(*_LINE_KEYS)
    )


def _count_shingle_overlap(
    pairs: DataFrame, texts: DataFrame, limits: RuleThresholds
) -> DataFrame:
    """Add each pair's shingle intersection size (``common``) and union size (``all``).

    ``sound`` is true if the document identified by ``key`` passes the base checks.
    """

    def hash_shingles(words: Column) -> Column:
        width = limits.shingle_words
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        hashes = transform(starts, lambda start: xxhash64(F.slice(words, start, width)))
        return array_distinct(hashes)

    pairs = store(pairs)
    lowercase_text = translate("text", ascii_uppercase, ascii_lowercase)
    words = regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0)
    shingle_sets = store(
        texts.select("key", "text")
        .join(broadcast_if_small(pairs.select("key")), "key", "left_semi")
        .select(
            "key",
            evaluate_once(words, hash_shingles).alias("own"),
            (~_compute_text_metrics(col("text"), limits)["base_failed"]).alias("sound"),
        )
        .dropDuplicates(["key"])
    )
    centres = shingle_sets.select(
        col("key").alias("centre"), col("own").alias("central")
    ).join(pairs.select("centre").distinct(), "centre", "left_semi")
    return store(
        join_hot_keys(pairs.join(shingle_sets, "key"), centres, ["centre"])
        .withColumn("common", size(array_intersect("own", "central")).cast("bigint"))
        .withColumn("all", size("own") + size("central") - col("common"))
        .drop("own", "central")
    )


def _has_too_few_words_left(
    n_words: Column, n_removed: Column, limits: RuleThresholds
) -> Column:
    n_remaining = n_words - n_removed
    return (n_remaining < limits.min_words) | (
        100 * n_remaining < limits.min_remaining_percent * n_words
    )


def _compute_text_metrics(text: Column, limits: RuleThresholds) -> Column:
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics_struct(words: Column, n_repeated: Column) -> Column:
        n_words = size(words).cast("bigint")
        counts = {
            "n_words": n_words,
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(lines_with_words, _count_duplicates),
            "n_repeat_words": n_repeated,
        }
        failed = (n_words < limits.min_words) | (
            100 * n_repeated > limits.max_repeat_percent * n_words
        )
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items()),
            failed.alias("base_failed"),
        )

    def compute_metrics(words: Column) -> Column:
        n_repeated = when(
            _may_have_repeats(words, limits.repeat_window),
            _count_repeated_words(words, limits.repeat_window),
        )
        return evaluate_once(
            n_repeated.otherwise(0).cast("bigint"),
            lambda count: build_metrics_struct(words, count),
        )

    return evaluate_once(
        regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_metrics
    )


def _add(total: Column, term: Column) -> Column:
    return total + term


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _may_have_repeats(words: Column, ngram_size: int) -> Column:
    """Check cheaply for possible repeated n-grams, ruling out most texts.

    Hashes n-grams of 2, 4, 8... words by combining the hashes of their halves.
    """

    def double_ngrams(ngrams: Column, length: int) -> Column:
        def hash_pairs(halves: Column) -> Column:
            shifted = F.slice(halves, length + 1, size(halves))
            return zip_with(halves, shifted, lambda left, right: xxhash64(left, right))

        return evaluate_once(ngrams, hash_pairs)

    ngrams = words
    for power in range(ngram_size.bit_length() - 1):
        ngrams = double_ngrams(ngrams, 1 << power)
    return (size(words) > ngram_size) & (evaluate_once(ngrams, _count_duplicates) > 0)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams, found by sorting and comparing neighbours."""

    def build_ngram(start: Column) -> Column:
        phrase = array_join(F.slice(words, start, ngram_size), " ")
        return struct(phrase.alias("phrase"), start.alias("start"))

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["phrase"].isin(
                *(get(ngrams, i + offset)["phrase"] for offset in (-1, 1))
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(ngram_size))
        )
        return aggregate(increments, lit(0), _add)

    ngrams = transform(sequence(lit(1), size(words) - ngram_size + 1), build_ngram)
    return evaluate_once(
        evaluate_once(sort_array(ngrams), find_repeated_starts), count_covered_words
    )

"""URL allowlist and blocklist filtering by host and path, without joining pages to rules."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    least,
    left,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from wardlake.llm.bloom import build_cascade
from wardlake.llm.rows import evaluate_once, with_struct_fields
from wardlake.llm.staging import store

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` based on each row's ``url``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, and is ASCII-lowercased.
    The path runs from there to ``?``, ``#`` or the end. Both are empty for a null URL or one
    without ``://``. Duplicate rows get the same verdict.

    ``rules`` has columns ``verdict``, ``host`` and ``path``. A rule matches its host and all
    subdomains if its path is a prefix of the page's path; a null path matches any path. The longest
    rule takes precedence, with ties broken by the longer host. A rule listed as both allow and
    block is treated as block. ``rule`` is the selected rule's host and path. If no rule matches, it
    is null and the verdict is ``default``. Rules that cannot match any URL, or whose verdict is
    neither ``allow`` nor ``block``, are ignored.

    Each URL is expanded into candidate rule keys. The candidates of all pages form the universe of
    a Bloom filter cascade, which then tests membership with no false positives. This reads
    ``pages`` three times, so it must not change between reads.
    """
    rule_keys = store(_build_rule_keys(rules))
    max_labels, path_lengths = rule_keys.agg(
        F.max("labels"), sort_array(collect_set("length"))
    ).first()
    candidate_keys = _build_candidate_keys(
        col("host"), col("path"), max_labels or 1, path_lengths
    )

    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    parsed = with_struct_fields(
        pages, struct(_ascii_lower(host).alias("host"), path.alias("path"))
    )
    rule_filter = build_cascade(
        rule_keys, parsed.select(explode(candidate_keys).alias("key"))
    )
    block_filter = build_cascade(rule_keys.filter("blocks"), rule_keys)

    def pick_longer(longest: Column, key: Column) -> Column:
        return when(F.length(longest) > F.length(key), longest).otherwise(key)

    def resolve_verdict(rule: Column) -> Column:
        verdict = when(rule.isNull(), default).when(block_filter.contains(rule), BLOCK)
        return struct(rule.alias("rule"), verdict.otherwise(ALLOW).alias("verdict"))

    longest_match = aggregate(
        F.filter(candidate_keys, rule_filter.contains),
        lit(None).cast("string"),
        pick_longer,
    )
    return with_struct_fields(parsed, evaluate_once(longest_match, resolve_verdict))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_well_formed = host.rlike(r"\A[^/?#]+\z") & path.rlike(r"\A(/[^?#]*)?\z")
    return rules.filter(is_well_formed & col("verdict").isin(ALLOW, BLOCK)).select(
        concat(host, path).alias("key"),
        (col("verdict") == BLOCK).alias("blocks"),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("length"),
    )


def _build_candidate_keys(
    host: Column, path: Column, max_labels: int, path_lengths: Sequence[int]
) -> Column:
    """Combine each host suffix, shortest first, with the path prefixes of the given lengths."""
    depths = sequence(lit(1), least(size(split(host, r"\.")), lit(max_labels)))
    prefix_lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda length: length <= F.length(path)
    )

    def build_keys_at_depth(depth: Column) -> Column:
        suffix = call_function("substring_index", host, lit("."), -depth)
        return transform(
            prefix_lengths, lambda length: concat(suffix, left(path, length))
        )

    return flatten(transform(depths, build_keys_at_depth))

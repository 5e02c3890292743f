"""Tests for URL rules and the Bloom filter cascade, using a linear scan of the rules as a reference."""

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import create_test_df
from tests.support import collect_multiset, get_executed_plan, values
from wardlake.llm.bloom import build_cascade
from wardlake.llm.queries import URL_RULES
from wardlake.llm.urls import filter_urls

PAGE_SCHEMA = "page_id bigint, url string, host string"
RULE_SCHEMA = "verdict string, host string, path string"


def compute_expected_verdict(url: str | None, rules: list[tuple]) -> tuple:
    _, separator, rest = (url or "").partition("://")
    host, slash, path = re.split("[?#]", rest)[0].partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if separator and f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def test_longest_matching_rule_takes_precedence(spark):
    hosts = [
        "com",
        "WWW.Example.com",
        "a.www.example.com",
        "example.com",
        "badexample.com",
    ]
    hosts += [
        "a.net",
        "net.org",
        "example.com:80",
        "É.net",
        "",
        "x..com",
        "x.io",
        "example.com.",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/1?x",
        "/EN/",
        "/es/\n",
        "/fr/#f",
        "?/en/",
        "/a/b/c",
        "/u=x://y/",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)] * 2
    urls += [None, "", "example.com/en/", "://com/", "http://com/" + "x" * 100_000]
    rules = [
        *URL_RULES,
        ("block", "org", ""),
        ("allow", "io", "/a/b"),
        ("allow", "x.io", "/a"),
    ]
    rules += [("block", "x.io", "/a")]
    ignored_rules = [
        (None, "net", "/"),
        ("block", None, "/"),
        ("block", "c", "om/en/1"),
    ]

    pages = create_test_df(spark, [(None, url, "stale") for url in urls], PAGE_SCHEMA)
    result = filter_urls(
        pages, spark.createDataFrame(rules + ignored_rules, RULE_SCHEMA)
    )
    actual = collect_multiset(result, "url", "host", "path", "rule", "verdict")
    assert actual == Counter(compute_expected_verdict(url, rules) for url in urls)
    assert not re.search("Join|Python|Arrow|Exchange", get_executed_plan(result))


def test_handles_empty_pages_and_empty_rules(spark):
    rules = spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    assert filter_urls(create_test_df(spark, [], PAGE_SCHEMA), rules).collect() == []
    page = create_test_df(spark, [(1, "http://a.com/", None)], PAGE_SCHEMA)
    result = filter_urls(page, rules.limit(0), default="block")
    assert collect_multiset(result, "rule", "verdict") == {(None, "block"): 1}


def test_bloom_cascade_is_exact_and_compact(spark):
    all_keys = spark.range(100_000).select("id", col("id").cast("string").alias("key"))
    member_keys = all_keys.filter(col("id") < 2000)
    cascade = build_cascade(member_keys, all_keys)
    assert values(all_keys.filter(cascade.contains(col("key"))), "id") == list(
        range(2000)
    )
    assert (
        len(cascade.levels) > 2
        and sum(8 * len(level.words) for level in cascade.levels) < 5000
    )
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(member_keys, all_keys, max_bytes=100)

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rotorwatch.llm import queries
from rotorwatch.llm.url_filter import classify_urls, seed_label
from rotorwatch.sources.tables import create_small_dataframe
from tests.llm.support import (
    row_multiset,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "url STRING, bad BOOLEAN")
    )


def reference_rule_match(url):
    """Return the URL's host and path, and the name and verdict of the longest matching rule, if any."""
    without_scheme = (url or "").partition("://")[2]
    host, slash, path = re.split("[?#]", without_scheme)[0].partition("/")
    host, path = host.encode().lower().decode(), slash + path
    host_rules = [
        rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
    ]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule and rule.verdict


def test_generalises_merges_and_blocks_templates(spark):
    rows = [(f"http://a.test/news/{i}.html", i == 0) for i in range(40)]
    rows += [(f"http://a.test/tag/{word}{word}", True) for word in prose(1, 30).split()]
    # Each of these branches has too few labels to be blocked on its own.
    rows += [
        (f"http://a.test/{segment}/{i}", i < 3 or None)
        for segment in "vwxyz"
        for i in range(6)
    ]
    rows += [
        (f"http://a.test/{segment}/{i}", True) for segment in "tu" for i in range(5)
    ]
    rows += [(f"http://b.test/tag/{i}", False) for i in range(9)]
    rows += [
        ("http://a.test/tag/unseen", None),
        ("http://a.test/news/99.html", None),
        ("http://c.test/one", True),
    ]
    rows += [(f"http://a.test/shop/{i}", None) for i in range(9)]
    actual = {
        row.url.removeprefix("http://"): row
        for row in classify_urls(pages(spark, rows), col("bad")).collect()
    }

    expected = {
        "a.test/tag/unseen": ("/~3/~3", "block"),
        "a.test/v/5": ("/~3/~3", "block"),
        "a.test/news/99.html": ("/news/{n}.html", "allow"),
        "a.test/news/0.html": ("/news/{n}.html", "allow"),
        "a.test/shop/1": ("/shop/{n}", "allow"),
        "b.test/tag/1": ("/tag/{n}", "allow"),
        "c.test/one": ("/*", "allow"),
    }
    assert {
        url: (actual[url].template, actual[url].verdict) for url in expected
    } == expected
    assert actual["c.test/one"].purity == pytest.approx((1 + 4 * 0.5) / (1 + 4))
    assert actual["a.test/v/5"].purity == pytest.approx(
        (55 + 4 * (1 + 4 * 0.5) / (40 + 4)) / (55 + 4)
    )


def test_only_segments_below_min_support_become_wildcards(spark):
    segment_counts = zip("abcdefg", (9, 7, 7, 6, 5, 4, 1))
    rows = [
        (f"http://a.test/{segment}", None)
        for segment, count in segment_counts
        for _ in range(count)
    ]
    classified_df = classify_urls(pages(spark, rows), col("bad"))
    assert dict(classified_df.groupBy("template").count().collect()) == {
        "/a": 9,
        "/b": 7,
        "/c": 7,
        "/d": 6,
        "/e": 5,
        "/*": 5,
    }


def test_small_blocked_section_does_not_affect_siblings_on_high_fanout_host(spark):
    segment_counts = {
        first + second: 25 for first in "ghijklm" for second in "ghijklm"
    } | {"fr": 30, "de": 20}
    rows = [
        (f"http://example.com/{segment}/{i}", None)
        for segment, count in segment_counts.items()
        for i in range(count)
    ]
    classified_df = classify_urls(
        pages(spark, rows), seed_label(col("url"), queries.URL_RULES), queries.URL_RULES
    )
    expected = {
        (f"/{segment}/{{n}}", "block" if segment == "de" else "allow", count)
        for segment, count in segment_counts.items()
    }
    assert (
        set(map(tuple, classified_df.groupBy("template", "verdict").count().collect()))
        == expected
    )


@pytest.mark.parametrize("levels", [3, 2_000])
def test_distinguishes_branches_at_any_depth(spark, levels):
    prefix = "/deep" * levels
    slugs = [first + second for first in "ghijk" for second in "ghijkl"]
    rows = [
        (f"http://a.test{prefix}/{segment}/{slug}", segment == "spam")
        for segment in ("spam", "news")
        for slug in slugs
    ]
    rows += [
        (f"http://a.test{prefix}/{segment}/unseen", None)
        for segment in ("spam", "news")
    ]
    actual = (
        classify_urls(pages(spark, rows), col("bad"))
        .groupBy("template", "verdict")
        .count()
        .collect()
    )
    assert set(map(tuple, actual)) == {
        (f"{prefix}/spam/*", "block", 31),
        (f"{prefix}/news/*", "allow", 31),
    }


def test_handles_edge_case_urls(spark):
    urls = [
        None,
        None,
        "",
        "example.org/es/",
        "://",
        "x://ORG/",
        "http://example.org",
        "http://notexample.org/es/",
    ]
    urls += [
        "http://É.Example.ORG/en/12?x=/es/#y",
        "http://a.com?/de/",
        "a://b.com/de/://c.org/",
    ]
    urls += ["http://a.com:80/de/", "http://a.com/fr/\nx", "http://a.com/DE/"]
    urls += ["http://a.net/" + "deep/" * 20_000, "http://a.net/" + "a" * 10**5 + "z"]
    classified_df = classify_urls(
        pages(spark, [(url, None) for url in urls]), col("bad"), queries.URL_RULES
    )
    actual = classified_df.collect()
    expected = [
        (url, *reference_rule_match(url)[:3], reference_rule_match(url)[3] or "allow")
        for url in urls
    ]
    assert row_multiset(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in actual
    ) == row_multiset(expected)
    assert preserves_conflicting_columns(actual)
    assert not re.search(
        "Python|Arrow|Pandas",
        classified_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_handles_empty_dataframe(spark):
    assert classify_urls(pages(spark, []), col("bad")).collect() == []


def test_query_applies_rules_and_otherwise_blocks_only_spam(spark, sample_tables):
    urls = {
        row["page_id"]: row["url"]
        for row in pq.read_table(f"{sample_tables}/pages.parquet").to_pylist()
    }
    actual = queries.url_verdicts(spark, sample_tables).collect()
    assert sorted(row.page_id for row in actual) == sorted(urls)
    for row in actual:
        host, path, rule, verdict = reference_rule_match(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert (
            row.verdict == (verdict or "allow")
            or not rule
            and re.search("spam|casino|pills|bets", host)
        )

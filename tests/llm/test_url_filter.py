"""Tests for site rules, the Bloom filter and the exact blocklist join. All URLs are synthetic."""

import re

import pytest

from genelean.llm.bloom import BlockedBloomFilter
from genelean.llm.plans import SITE_RULES
from genelean.llm.url_filter import Rule, classify_urls
from tests.helpers import assert_same_rows, physical_plan, collect_tuples
from tests.llm.samples import with_clashing_columns

PAGES_SCHEMA = "page_id long, url string"
LONG_PATH = "/en/" + "x" * 200_000
EXPECTED_RULE_MATCHES = {
    "http://a.net/": ("a.net", "/", "net/", "block"),
    "http://net/x": ("net", "/x", "net/", "block"),
    "http://a.net?to=/x": ("a.net", "", None, "allow"),
    "http://planet/x": ("planet", "/x", None, "allow"),
    "HTTP://WWW.Example.NET/en/1?q#f": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.com/de/#/x": ("example.com", "/de/", "example.com/de/", "block"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "http://É.org/fr/a://b.net/": ("É.org", "/fr/a://b.net/", "org/fr/", "allow"),
    "x\n://a\n.net/b\n": ("a\n.net", "/b\n", "net/", "block"),
    f"://example.net{LONG_PATH}": (
        "example.net",
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
    "a.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_takes_precedence(frame):
    rows = [*enumerate(EXPECTED_RULE_MATCHES), (0, "http://a.net/"), (None, None)]
    pages_df = with_clashing_columns(frame(PAGES_SCHEMA, rows))
    blocklist_df = frame("url string", zip([None, "", "http://É.org/fr/a://b.net/"]))
    result = classify_urls(pages_df, blocklist_df, SITE_RULES).drop(
        "canonical_url", "listed"
    )
    assert_same_rows(
        result, [(page_id, *EXPECTED_RULE_MATCHES[url]) for page_id, url in rows]
    )
    assert not re.search("Python|Pandas|Arrow|NestedLoop", physical_plan(result))
    assert classify_urls(pages_df.limit(0), blocklist_df.limit(0)).collect() == []


def test_blocks_equivalent_forms_of_blocklisted_url(frame):
    equivalent_urls = [
        "http://bad.example/a/b?x=1&y=2",
        "HTTPS://user@WWW.Bad.Example.:443//a//b/?y=2&utm_source=feed&x=1#top",
    ]
    other_locations = "bad.example/a/B", "m.bad.example/a/b", "bad.example:81/a/b"
    pages_df = frame(
        PAGES_SCHEMA,
        enumerate(
            equivalent_urls
            + [f"http://{location}?x=1&y=2" for location in other_locations]
        ),
    )
    result = classify_urls(pages_df, frame("url string", zip(equivalent_urls[:1] * 2)))
    assert [row.verdict for row in sorted(result.collect())] == ["block"] * 2 + [
        "allow"
    ] * 3


def test_normalizes_percent_encoding_and_dot_segments(frame):
    canonical_paths = {
        "/%61/%7e%2D?%78=%31": "/a/~-?x=1",
        "/a/./b/../../../c/%2e%2E/d/.": "/d",
        "/a/..": "",
        "/..a/.../b..": "/..a/.../b..",
        "/a%2Fb+c%2B%2561%ff%zz%4%?q=%26+é": "/a%2Fb+c%2B%2561%ff%zz%4%?q=%26+é",
    }
    for byte in range(256):
        is_unreserved = re.fullmatch("[A-Za-z0-9._~-]", chr(byte))
        canonical_paths[f"/x%{byte:02X}"] = (
            f"/x{chr(byte)}" if is_unreserved else f"/x%{byte:02X}"
        )
    pages_df = frame(
        PAGES_SCHEMA, enumerate(f"http://bad.example{path}" for path in canonical_paths)
    )
    result = classify_urls(pages_df, frame("url string", [("http://bad.example/d",)]))
    expected = [
        (page_id, f"bad.example{path}", page_id == 1)
        for page_id, path in enumerate(canonical_paths.values())
    ]
    assert_same_rows(result.select("page_id", "canonical_url", "listed"), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(100_000).selectExpr(
        "string(id) AS value", "id < 20000 AS held"
    )
    flagged_df = BlockedBloomFilter(values_df.where("held"), "value", 20_000).mark(
        values_df, "passed"
    )
    positive_counts = dict(
        collect_tuples(flagged_df.where("passed").groupBy("held").count())
    )
    assert (
        positive_counts[True] == 20_000 and 0 < positive_counts[False] < 0.002 * 80_000
    )


def test_exact_join_removes_false_positives_from_saturated_filter(frame, as_if_large):
    page_ids = [*range(3000), *[3] * 1500]
    pages_df = frame(
        PAGES_SCHEMA,
        [(page_id, f"http://site.example/{page_id}") for page_id in page_ids],
    )
    result = classify_urls(pages_df, pages_df.where("page_id % 3 = 0"), bits_per_key=1)
    assert_same_rows(
        result.select("page_id", "listed"),
        [(page_id, page_id % 3 == 0) for page_id in page_ids],
    )


def test_rejects_rule_with_unknown_verdict(frame):
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(
            frame(PAGES_SCHEMA, []), frame(PAGES_SCHEMA, []), [Rule("maybe", "net")]
        )

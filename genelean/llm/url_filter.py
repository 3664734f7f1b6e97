"""URL filtering with a small set of site rules and a blocklist of any size, without Python UDFs.

The blocklist's canonical URLs are loaded into a blocked Bloom filter. Only possible matches go
through the exact join, so nearly all pages skip it regardless of the blocklist's size.

A URL that is null or lacks ``://`` has an empty host and path, matches no rule and is allowed.
Every row gets one verdict, including duplicate rows and null ids, and URLs are never truncated.
Null and duplicate blocklist entries have no effect. Other columns are ignored, and either table
may be empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    url_decode,
    when,
)

from genelean.llm.bloom import BlockedBloomFilter
from genelean.operators.joins import LookupTable

# Captures host, path and query, starting at the first "://".
_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)[?]?([^#]*)"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = "^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
# A "%" that does not encode an unreserved character: a letter, digit or one of "-._~" (RFC 3986).
_PRESERVED_ESCAPE_PATTERN = "(?i)%(?![46][1-9a-f]|[57][0-9a]|3[0-9]|2[de]|5f|7e)"


@dataclass(frozen=True)
class Rule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_key: float = 16,
) -> DataFrame:
    """Classify each ``(page_id, url)`` row as allowed or blocked.

    Returns ``(page_id, host, path, rule, verdict, canonical_url, listed)``. The longest matching
    rule takes precedence, with ties going to block rules. If no rule matches, a page is blocked
    when its canonical URL equals that of a ``url`` in ``blocklist``.
    """
    entries = (
        _parse_urls(blocklist)
        .select("canonical_url")
        .distinct()
        .withColumn("listed", lit(True))
    )
    lookup = LookupTable(entries, "canonical_url", count=count("*"))
    bloom = BlockedBloomFilter(
        lookup.table, "canonical_url", lookup.measured["count"], bits_per_key
    )

    marked = bloom.mark(_parse_urls(pages, "page_id"), "possible_hit")
    bloom_misses = marked.where("NOT possible_hit").withColumn("listed", lit(False))
    checked_hits = lookup.join(marked.where("possible_hit"), if_large="shuffle_hash")
    return (
        bloom_misses.unionByName(checked_hits.fillna({"listed": False}))
        .withColumn("fitting", _longest_matching_rule(rules))
        .selectExpr(
            "page_id",
            "host",
            "path",
            "fitting.rule",
            "coalesce(fitting.verdict, if(listed, 'block', 'allow')) AS verdict",
            "canonical_url",
            "listed",
        )
    )


def _parse_urls(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse each ``url`` into ``host``, ``path`` and ``canonical_url``.

    Canonicalisation removes the scheme, user info, leading ``www.``, trailing dot, default port,
    fragment, unnecessary percent-encoding, dot segments, repeated or trailing slashes and tracking
    parameters, and sorts the remaining query parameters.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    lower_host = translate(host, ascii_uppercase, ascii_lowercase)
    parts = df.select(
        *keep_cols, lower_host.alias("host"), path.alias("path"), query.alias("query")
    )

    clean_host = regexp_replace(
        substring_index("host", "@", -1), r"^www\.|\.?(:(80|443)?)?\z", ""
    )
    clean_path = _normalize_path(_decode_unreserved(col("path")))
    all_params = split(_decode_unreserved(col("query")), "&")
    params = F.filter(
        all_params, lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN)
    )
    sorted_query = nullif(array_join(sort_array(params), "&"), lit(""))
    canonical = when(
        col("host") != "", concat_ws("?", concat(clean_host, clean_path), sorted_query)
    )
    return parts.select(*keep_cols, "host", "path", canonical.alias("canonical_url"))


def _decode_unreserved(text: Column) -> Column:
    """Percent-decode unreserved characters, escaping "+" and other "%" first to preserve them."""
    escaped = regexp_replace(
        regexp_replace(text, _PRESERVED_ESCAPE_PATTERN, "%25"), "[+]", "%2B"
    )
    return when(text.contains("%"), url_decode(escaped)).otherwise(text)


def _normalize_path(path: Column) -> Column:
    """Remove empty and "." path segments, and resolve each ".." to the parent path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    segments = array_remove(array_remove(split(path, "/"), ""), ".")
    resolved = aggregate(segments, array().cast("array<string>"), apply_segment)
    return concat_ws(
        "/", lit(""), when(path.contains("/.."), resolved).otherwise(segments)
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    ):
        if rule.verdict not in ("allow", "block") or not rule.host:
            raise ValueError(
                f"A rule needs a host and the verdict allow or block: {rule}"
            )
        host = translate(lit(f".{rule.host}"), ascii_uppercase, ascii_lowercase)
        is_match = concat(lit("."), "host").endswith(host) & col("path").startswith(
            rule.path
        )
        rule_struct = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        cases.append(when(is_match, rule_struct))
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))

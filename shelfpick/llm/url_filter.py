"""Allow or block URLs against any number of host and path rules, using only DataFrame functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpick.llm.prefix_join import prefix_join

RULES_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _reversed_host(host: str) -> Column:
    """`www.example.com` as `com.example.www.`, which the keys of its subdomains start with and no others."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(F.col("host")).alias("host")
    path = F.coalesce("path", F.lit("")).alias("path")
    valid_rules = rules.filter("host IS NOT NULL AND verdict IN ('allow', 'block')")
    return valid_rules.groupBy(host, path).agg(F.max("verdict").alias("verdict"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return `page_id`, the URL's `host` and `path`, the best matching `rule` and the `verdict` for each page.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased. The path runs from there
    to `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` follows `RULES_SCHEMA`. A rule matches its host and all subdomains when its path is a prefix of
    the URL path. The longest rule takes precedence, with ties resolved to `block`. Unmatched URLs get
    `default`. A null rule path matches every path. Rules with a null host or an invalid verdict are ignored.

    One prefix join matches hosts and a second matches their path rules. Duplicate rows and rows with a null
    id are evaluated like any other. Empty input produces empty output. Other columns are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    urls = pages.select(
        F.monotonically_increasing_id().alias("row_no"),
        "page_id",
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rules = _deduplicate_rules(rules)
    host_prefixes = rules.select(_reversed_host("host").alias("prefix")).distinct()
    path_prefixes = rules.select(
        F.concat_ws("/", _reversed_host("host"), "path").alias("prefix"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    host_matches = prefix_join(urls, _reversed_host("host"), "row_no", host_prefixes)
    host_matches = host_matches.select(
        *urls.columns, F.coalesce("match.prefix", F.lit("")).alias("ruled_host")
    )
    path_matches = prefix_join(
        host_matches, F.concat_ws("/", "ruled_host", "path"), "row_no", path_prefixes
    )
    best_match = F.max(
        F.struct(F.length("match.rule"), "match.verdict", "match.rule")
    ).alias("best")
    evaluated_urls = path_matches.groupBy(*urls.columns).agg(best_match)
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return evaluated_urls.select("page_id", "host", "path", "best.rule", verdict)

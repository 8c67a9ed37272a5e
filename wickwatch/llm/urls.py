"""URL allowlists and blocklists, matched on hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    inline,
    left,
    lit,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
)

from wickwatch.functions.columns import ascii_lower
from wickwatch.llm.tables import keep
from wickwatch.operators.joins import BROADCAST_LIMIT_BYTES, lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for paths that start with `path` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


def build_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Convert a short list of rules to the DataFrame that `filter_urls` expects."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(
        inline(
            rule_structs.cast("array<struct<verdict:string,host:string,path:string>>")
        )
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Assign a verdict to every row of `pages` (page_id, url) using `rules` (verdict, host, path).

    Each URL is expanded into the host suffixes and path prefixes whose lengths occur in the rules. These expressions
    are equi-joined to the rules on the first `prefix_bytes` of their SHA-256, and matches are verified against the full
    digest. The longest rule takes precedence, with ties broken by the longer host and then in favour of blocking. Rules
    are broadcast if their files fit within `broadcast_limit`; otherwise a shuffle join is used with skewed keys salted.

    Returns page_id, url, host, path, rule and verdict for each input row, including duplicates. If no rule matches,
    rule is null and verdict is `default`. The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z
    lower-cased; the path continues up to `?` or `#`. Both are empty if the URL is null or has no `://`. Rules with a
    null host or verdict are ignored, and a null rule path is treated as empty. Other columns are ignored.
    """
    hashed_rules = keep(_hash_rules(rules, prefix_bytes))
    # Safe to collect: the number of distinct lengths is bounded by the length of the longest rule.
    label_counts, path_lengths = hashed_rules.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()

    url = coalesce(col("url").cast("string"), lit(""))
    parsed = pages.select(
        "page_id",
        "url",
        ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    # Append a null digest as a sentinel for the input row, so pages with no matching rule are still counted.
    digests = array_append(_expression_digests(label_counts, path_lengths), lit(None))
    probes = parsed.withColumn("digest", explode(digests)).withColumn(
        "prefix", _prefix("digest", prefix_bytes)
    )
    candidates = lookup_join(
        probes,
        hashed_rules.drop("labels", "path_length"),
        "prefix",
        "page_id",
        "left",
        broadcast_limit,
    )

    is_sentinel = col("digest").isNull()
    is_match = col("digest") == col("rule_digest")
    best_matches = (
        candidates.filter(is_sentinel | is_match)
        .groupBy(*parsed.columns)
        .agg(F.max("ranked").alias("winner"), count_if(is_sentinel).alias("copies"))
    )
    return best_matches.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        *parsed.columns,
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    precedence = struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        rule.alias("rule"),
        "verdict",
    )
    hashed = rules.dropna(subset=["host", "verdict"]).select(
        _digest(host, path).alias("rule_digest"),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        precedence.alias("ranked"),
    )
    return hashed.distinct().withColumn("prefix", _prefix("rule_digest", prefix_bytes))


def _expression_digests(label_counts: list[int], path_lengths: list[int]) -> Column:
    def filter_lengths(lengths: list[int], max_length: Column) -> Column:
        return F.filter(
            lit(sorted(lengths)).cast("array<int>"), lambda length: length <= max_length
        )

    labels = split("host", r"\.")
    path = col("path")
    suffixes = transform(
        filter_lengths(label_counts, size(labels)),
        lambda n: array_join(F.slice(labels, -n, n), "."),
    )
    prefixes = transform(
        filter_lengths(path_lengths, F.length(path)), lambda n: left(path, n)
    )
    return flatten(
        transform(
            suffixes,
            lambda suffix: transform(prefixes, lambda prefix: _digest(suffix, prefix)),
        )
    )


def _digest(host: Column, path: Column) -> Column:
    """Hash the host and path, using `#` as the delimiter because it cannot appear in either."""
    return sha2(concat(host, lit("#"), path), 256)


def _prefix(digest_col: str, num_bytes: int) -> Column:
    return unhex(substring(digest_col, 1, 2 * num_bytes))

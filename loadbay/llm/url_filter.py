"""URL allowlist and blocklist matching as a sort-merge range join, using only column expressions.

With its labels reversed, a host is a prefix of all its subdomains, and a path is a prefix of all its
subpaths. Keys that share a prefix form an interval, and these intervals are either nested or disjoint.
A sweep in key order therefore only needs a stack of the open intervals.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    explode,
    expr,
    inline,
    last,
    length,
    lit,
    reverse,
    sequence,
    split,
    stack,
    struct,
    when,
)

from loadbay.llm.corpus import select_and_cast
from loadbay.llm.key_ranges import KeyRanges
from loadbay.llm.urls import extract_host, extract_path
from loadbay.operators.skew import find_hot_keys, lookup_join
from loadbay.runtime import materialize

_URL_KEYS = ["host", "path"]


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for :func:`judge_urls` from a short, non-empty list of ``(verdict, host, path)``."""
    rule_structs = [struct(*map(lit, rule)) for rule in rules]
    return (
        spark.range(0, 1, 1, 1)
        .select(inline(array(*rule_structs)))
        .toDF("verdict", "host", "path")
    )


def judge_urls(
    pages_df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each page.

    ``rules_df`` has ``verdict``, ``host`` and ``path`` columns and can be any size. A rule matches URLs on
    its host or any subdomain whose path starts with the rule's path. The longest rule takes precedence,
    with ties broken by the longer host, then ``block`` over ``allow``. If no rule matches, ``rule`` is
    null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Null and duplicate ids are preserved.
    Rules without a host or verdict are ignored, and a null rule path matches every path.
    """
    url = col("url")
    parsed_df = select_and_cast(pages_df, page_id="long", url="string").select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    url_counts_df = materialize(parsed_df.groupBy(_URL_KEYS).count())
    matches_df = _match_most_specific_rules(
        url_counts_df.select(_URL_KEYS), _normalize_rules(rules_df)
    )
    joined_df = lookup_join(
        parsed_df,
        matches_df,
        _URL_KEYS,
        "left",
        find_hot_keys(url_counts_df, _URL_KEYS, "count"),
    )
    return joined_df.select(
        "page_id",
        *_URL_KEYS,
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def _normalize_rules(rules_df: DataFrame) -> DataFrame:
    typed_df = select_and_cast(
        rules_df, verdict="string", host="string", path="string"
    ).fillna({"path": ""})
    # A parsed host or path never contains its terminating delimiters, so rules with them cannot match.
    valid_df = typed_df.filter(
        "verdict IS NOT NULL AND host NOT RLIKE '[/?#]' AND path NOT RLIKE '[?#]'"
    )
    host = extract_host(concat(lit("://"), "host"))
    return materialize(
        valid_df.groupBy(host.alias("host"), "path").agg(
            F.max("verdict").alias("verdict")
        )
    )


def _match_most_specific_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Find each URL's best rule by prefix-matching hosts to rule domains, then paths within those domains."""
    reversed_host = concat(array_join(reverse(split("host", r"\.")), "."), lit("."))
    domains_df = rules_df.select(
        _key(reversed_host), col("host").alias("value")
    ).distinct()
    domain_matches_df = match_prefixes(
        urls_df.select("*", _key(reversed_host, lit("#"), "path")), domains_df
    )
    url_domains_df = materialize(
        domain_matches_df.select(*_URL_KEYS, explode("stack").alias("domain"))
    )

    rule = concat("host", "path")
    ranked_rule = struct(
        length(rule).alias("length"),
        length("host").alias("reach"),
        "verdict",
        rule.alias("rule"),
    )
    prefixes_df = rules_df.select(
        _key("host", lit("#"), "path"), ranked_rule.alias("value")
    )
    # Append the host to the key to avoid skew when many subdomains share a path.
    points_df = url_domains_df.select(
        *_URL_KEYS, _key("domain", lit("#"), "path", lit("#"), "host")
    )
    return (
        match_prefixes(points_df, prefixes_df)
        .groupBy(_URL_KEYS)
        .agg(F.max(element_at("stack", -1)).alias("best"))
    )


def _key(*parts: Column | str) -> Column:
    return concat(*parts).cast("binary").alias("key")


def match_prefixes(points_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Return the rows of ``points_df`` whose binary ``key`` starts with a ``key`` in ``prefixes_df``.

    Prefix keys must be unique. The added ``stack`` column lists the ``value`` of each matching prefix,
    shortest first. Both sides are partitioned into the same key ranges, and each prefix is replicated to
    every range its interval overlaps. Within a range, the running sum of interval starts (+1) and ends
    (-1) gives the stack height, and each level holds the value most recently pushed to it.
    """
    ranges = KeyRanges(points_df)
    # The byte FF never occurs in UTF-8, so it is a safe upper bound.
    lower_bound = col("key")
    upper_bound = concat("key", lit(b"\xff"))
    overlapping_blocks = explode(
        sequence(ranges.block_of(lower_bound), ranges.block_of(upper_bound))
    )
    endpoints = stack(lit(2), lower_bound, lit(1), upper_bound, lit(-1))
    endpoints_df = prefixes_df.withColumn("block", overlapping_blocks).select(
        "block", "value", endpoints.alias("key", "step")
    )

    running_window = (
        Window.partitionBy("block")
        .orderBy("key", desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    height = F.sum("step").over(running_window).cast("int").alias("height")
    max_height = endpoints_df.select(height).agg(F.max("height")).first()[0] or 1
    pushed_values = (
        when(expr(f"step = 1 AND height = {level + 1}"), col("value"))
        for level in range(max_height)
    )
    levels = array(
        *(last(value, ignorenulls=True).over(running_window) for value in pushed_values)
    )

    events_df = points_df.withColumns(
        {"block": ranges.block_of(col("key")), "step": lit(0)}
    )
    return (
        ranges.deal(events_df.unionByName(endpoints_df, allowMissingColumns=True))
        .select("*", height)
        .withColumn("levels", levels)
        .filter("step = 0 AND height > 0")
        .select(*points_df.columns, F.slice("levels", 1, "height").alias("stack"))
    )

"""Classify URLs with allow and block rules, falling back to the host's link graph scores if none match.

The rules also seed the graph: a host's initial trust and distrust are the fractions of its known URLs
that the rules allow and block, respectively. No Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    startswith,
    struct,
    substring_index,
    translate,
    when,
)

from platewise.functions.core import first_where
from platewise.llm.link_trust import propagate_trust
from platewise.operators.skew import HotKeys
from platewise.workspace import materialize, staging

# Comments and scripts also match, with an empty capture group, so that links inside them are skipped.
_LINK = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^\s"'<>]+))"""
)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for `classify_urls` from a small set of (`allow` or `block`, host, path) tuples."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in rules])
    return spark.range(0, 1, 1, 1).select(
        inline(rule_array.cast("array<struct<action:string,host:string,path:string>>"))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    min_distrust: float = 0.1,
    damping: float = 0.5,
    link_domains: bool = True,
) -> DataFrame:
    """Classify each row of `pages` (page_id, url, html) as allowed or blocked.

    Returns the columns `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust`.

    A rule (action, host, path) matches its host and all subdomains if its path is a prefix of the URL's.
    The longest match wins; ties go to block rules, then to the first by name. If no rule matches, a
    page is blocked when its host's distrust is at least `min_distrust` and exceeds its trust.

    Edges are the links between hosts in `html`. With `link_domains`, edges are also added in both
    directions between a host and its parent domain, unless the parent is a top-level domain.

    A URL that is null or has no `://` gets an empty host and path, is excluded from the graph and is
    allowed. Null html has no links. Duplicate rows and null ids are classified like any other row.

    Pages of any length are scanned in full, in linear time. Other columns are ignored, and empty input
    produces empty output.
    """
    with staging(pages.sparkSession) as persist_result:
        after_scheme = regexp_extract(coalesce("url", lit("")), r"://([^?#]*)", 1)
        links = array_remove(
            array_distinct(regexp_extract_all("html", lit(_LINK), 1)), ""
        )
        parsed = materialize(
            pages.select("page_id", *_host_and_path(after_scheme), links.alias("links"))
        )
        outlinks = parsed.select(
            col("host").alias("source"), explode("links").alias("link")
        )
        outlinks = outlinks.select("source", *_host_and_path(col("link"))).filter(
            "source != '' AND host != ''"
        )
        urls = materialize(
            parsed.select("host", "path")
            .union(outlinks.drop("source"))
            .filter("host != ''")
            .distinct()
        )

        hosts = materialize(_with_rules(urls.select("host").distinct(), rules))
        action = _first_matching_rule()["action"]
        seeds = (
            HotKeys.find(urls, ["host"])
            .join(urls, hosts, ["path"])
            .groupBy("host")
            .agg(
                _fraction_where(action == "allow").alias("trust"),
                _fraction_where(action == "block").alias("distrust"),
            )
        )
        edges = outlinks.select("source", col("host").alias("target"))
        scores = propagate_trust(
            edges.union(_domain_edges(hosts)) if link_domains else edges, seeds, damping
        )

        scored_hosts = materialize(hosts.join(scores, "host", "left"))
        scored_pages = HotKeys.find(parsed, ["host"]).join(
            parsed, scored_hosts, ["page_id", "path"], "left"
        )
        scored_pages = scored_pages.fillna(0.0, ["trust", "distrust"]).withColumn(
            "deciding", _first_matching_rule()
        )
        is_distrusted = (col("distrust") >= min_distrust) & (
            col("distrust") > col("trust")
        )
        verdict = coalesce(
            "deciding.action", when(is_distrusted, "block").otherwise("allow")
        ).alias("verdict")
        return persist_result(
            scored_pages.select(
                "page_id", "host", "path", "deciding.rule", verdict, "trust", "distrust"
            )
        )


def _host_and_path(after_scheme: Column) -> list[Column]:
    host, path = (
        regexp_extract(after_scheme, r"\A([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return [_ascii_lower(host).alias("host"), path.alias("path")]


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach to each host the `rules` for that host and its parent domains, sorted by precedence."""
    is_valid = (
        col("action").isin("allow", "block") & (col("host") != "") & isnotnull("path")
    )
    max_labels = F.max(size(split("host", r"\.")))
    n_labels, n_invalid = rules.agg(max_labels, count("*") - count_if(is_valid)).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules lack a host, a path or one of the actions allow and block."
        )
    name = concat(_ascii_lower(col("host")), "path")
    precedence = struct(
        (-length(name)).alias("shortness"), (col("action") == "allow").alias("allows")
    )
    entry = struct(precedence.alias("precedence"), name.alias("rule"), "path", "action")
    domain_rules = rules.select(
        _ascii_lower(col("host")).alias("domain"), entry.alias("entry")
    )
    domains = array_distinct(
        array(*[substring_index("host", ".", -n - 1) for n in range(n_labels or 1)])
    )
    host_rules = hosts.withColumn("domain", explode(domains)).join(
        domain_rules, "domain", "left"
    )
    return host_rules.groupBy("host").agg(
        array_sort(collect_set("entry")).alias("rules")
    )


def _first_matching_rule() -> Column:
    return first_where(col("rules"), lambda rule: startswith("path", rule["path"]))


def _fraction_where(condition: Column) -> Column:
    return count_if(condition) / count("*")


def _domain_edges(hosts: DataFrame) -> DataFrame:
    """Return edges in both directions between each host and its parent domain.

    Hostnames must end in a letter, which excludes IP addresses and hosts with a port.
    """
    parent = regexp_extract("host", r"\A[^.]+\.([^.]+\..*\p{L})\z", 1)
    pairs = hosts.select("host", parent.alias("parent")).filter("parent != ''")
    return pairs.selectExpr("stack(2, host, parent, parent, host) AS (source, target)")

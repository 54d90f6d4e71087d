"""Allow and block lists for URLs, extended to the URLs that no rule names.

URLs decided by a rule are the labelled examples.  Per host, paths form a tree of
templates in which variable segments (those with digits, and long ones) are wildcards.  From
the root down, a branch whose share of blocked URLs is statistically like its parent's
is merged with the parent; any other keeps its own share, smoothed towards the
parent's.  A template with a blocked share of one half or more is rejected.  A host is judged
by its own URLs alone, so one without labelled URLs is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.storage import saved, sent_if_small
from feedpulse.llm.words import lower_ascii


@dataclass(frozen=True)
class UrlRule:
    """``host`` with all its subdomains, paths from ``path`` on; the longest rule wins."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

_PARTS = r"(?s)\A.*?://([^/?#]*+)([^?#]*+)"
# A segment with a digit, or this long, is a wildcard.
_VARIABLE = r"[0-9]|.{25}"
# Levels of the tree; what follows in a longer path is one segment.
LEVELS = 16
# Blocked share of a host before anything is known of it.
PRESUMED = 0.2
# Weight of the parent's share, in URLs; |z| from which a branch differs from its parent.
PRIOR, DIFFERENT = 4.0, 1.96


def _rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest fitting rule as (length, rule, verdict); null if none fits."""
    fitting = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(len(r.host + r.path)).alias("length"),
                               F.lit(r.host + r.path).alias("rule"),
                               F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*fitting))


def _share(parent: Column, blocked: Column, n: Column) -> Column:
    """Blocked share of a branch, given its parent's."""
    spread = F.sqrt(F.greatest(parent * (1 - parent), F.lit(1e-4)) * n)
    alike = F.abs(blocked - parent * n) < DIFFERENT * spread
    return F.when(alike, parent).otherwise((blocked + PRIOR * parent) / (n + PRIOR))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES) -> DataFrame:
    """Verdict on each URL.

    pages: page_id, url.  One row for each row of pages: page_id, host, path, rule (null
    if none fits), template, blocked_share, verdict (allow or block).  A null url or one
    without ``://`` has an empty host and path.
    """
    url = F.coalesce("url", F.lit(""))
    judged = (
        pages.select("page_id", lower_ascii(F.regexp_extract(url, _PARTS, 1)).alias("host"),
                     F.regexp_extract(url, _PARTS, 2).alias("path"))
        .withColumn("found", _rule(F.col("host"), F.col("path"), rules))
        .withColumn("segments", F.transform(F.split("path", "/", LEVELS + 1), lambda s: F.when(
            s.rlike(_VARIABLE), "*").otherwise(s)))
        .withColumn("leaf", F.xxhash64("host", "segments")))
    leaves = saved(judged.groupBy("leaf", "host", "segments").agg(
        F.count_if(F.col("found.verdict") == "block").alias("blocked"), F.count("found").alias("labelled")),
        "url-templates")

    # Every template with the branches it lies in, the host's root first.
    nodes = leaves.select("leaf", "blocked", "labelled", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("segments")), lambda depth: F.struct(
            depth.alias("depth"), F.xxhash64("host", F.slice("segments", F.lit(1), depth)).alias("node")))).alias("at"))
    tree = saved(nodes.where("labelled > 0").groupBy(F.col("at.node").alias("node")).agg(
        F.sum("blocked").alias("k"), F.sum("labelled").alias("m")), "url-branches")
    down = nodes.join(sent_if_small(tree), F.col("at.node") == F.col("node")).groupBy("leaf").agg(
        F.array_sort(F.collect_list(F.struct("at.depth", "k", "m"))).alias("down"))
    shares = saved(down.select("leaf", F.aggregate(
        "down", F.lit(PRESUMED), lambda share, x: _share(share, x["k"], x["m"])).alias("share")), "url-shares")
    share = F.coalesce("share", F.lit(PRESUMED))
    return (judged.join(sent_if_small(shares), "leaf", "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.array_join("segments", "/").alias("template"), share.alias("blocked_share"),
                    F.coalesce("found.verdict", F.when(share >= 0.5, "block").otherwise("allow")).alias("verdict")))

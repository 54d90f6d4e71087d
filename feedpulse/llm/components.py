"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.storage import saved


def joining_links(links: DataFrame) -> DataFrame:
    """Links (a, b) without those that join nothing new within their partition.

    They reach the same nodes.  A group of n nodes that are all linked keeps n - 1 links a
    partition at most, of up to n * n.
    """
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        above: dict[int, int] = {}

        def top(node: int) -> int:
            while (up := above.get(node, node)) != node:
                above[node] = node = above.get(up, up)
            return node

        for batch in batches:
            kept = []
            for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
                one, other = top(a), top(b)
                if one != other:
                    above[max(one, other)] = min(one, other)
                    kept.append((a, b))
            yield pd.DataFrame(kept, columns=["a", "b"], dtype="int64")
    return links.select("a", "b").mapInPandas(keep, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each node reaches.

    links: a, b (bigint), undirected.  Returns node, component for every node that has a
    link to another; nulls and links of a node to itself are ignored.  Each round hangs the
    larger and then the smaller neighbours of every node onto the smallest one, until the
    links are stars; rounds grow with the logarithm of the longest path.
    """
    edges = saved(links.where("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        upper = both.where("v > u").join(least, "u") \
            .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        upper = saved(upper, "links")
        least = upper.groupBy("u").agg(F.min("v").alias("m"))
        lower = upper.join(least, "u").where("v != m") \
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(lower.union(least).distinct(), "links")

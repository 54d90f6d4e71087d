"""Hashtag totals that follow every post's current version, however often it was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.hashtags import hashtag_occurrences, id_segments, joined_segments

# Stored lists are cut into pieces of this many ids, so that no task holds a popular tag's.
_PIECE = 10_000
# Places stored ids before new ones, whose ranges are far higher.
_STORED = -(1 << 62)


def corrected_totals(totals: DataFrame, current: DataFrame) -> DataFrame:
    """``hashtag, lang, counter, post_ids`` after the posts of ``current`` replaced their old uses.

    ``current`` has each post once, in its newest version.  Ids of these posts leave every stored
    list; then each use in the newest version adds its post's id, ascending, repeats kept.  The
    counter changes by as many ids as leave and come.  Keys without ids have no row.
    """
    keys = ["hashtag", "lang"]
    ids = totals.select(*keys, F.posexplode("post_ids").alias("place", "post_id"))
    kept = ids.join(current.select("post_id"), "post_id", "left_anti")
    in_order = F.array_sort(F.collect_list(F.struct("place", "post_id")))
    stored = kept.groupBy(*keys, (F.floor(F.col("place") / _PIECE) + F.lit(_STORED)).alias("id_range")).agg(
        F.count("*").alias("counter"), F.transform(in_order, lambda x: x["post_id"]).alias("post_ids"))
    # What a stored counter has beyond its list stays as it is.
    beyond = totals.select(*keys, (F.col("counter") - F.size("post_ids")).alias("counter")).where("counter != 0") \
        .select(*keys, F.lit(_STORED).cast("bigint").alias("id_range"), "counter",
                F.array().cast("array<bigint>").alias("post_ids"))
    new = id_segments(hashtag_occurrences(current), keys)
    return joined_segments(stored.unionByName(beyond).unionByName(new), keys).where(F.size("post_ids") > 0)

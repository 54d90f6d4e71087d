"""The newest posts behind the leading stored hashtags, so that a reader sees what each is about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.hashtag_store import HashtagStore
from feedpulse.operators.hashtags import top_hashtags_all_languages
from feedpulse.operators.ranking import rank_within


def newest_versions(lines: DataFrame) -> DataFrame:
    """Each post once, as its line with the highest ``line_id`` has it."""
    others = [c for c in lines.columns if c != "post_id"]
    return lines.groupBy("post_id").agg(F.max_by(F.struct(*others), "line_id").alias("row")) \
        .select("post_id", "row.*")


def hashtag_digest(store: HashtagStore, lines: DataFrame, k: int = 10) -> DataFrame:
    """The k newest posts of each of the k leading hashtags of every language.

    ``lines`` are converted lines with their ``line_id``.  A stored post counts for a hashtag if
    it is among them, even if its newest version lacks the tag.  A hashtag without such posts has
    no row but keeps its rank.
    """
    keys = ["hashtag", "lang"]
    leading = top_hashtags_all_languages(store.counters(), k).withColumnRenamed("rank", "hashtag_rank")
    posts = newest_versions(lines.select("post_id", "line_id", "ts_ms", "user_name", "text"))
    # Only the leading hashtags' ids are read out of the stored lists.
    behind = store.post_ids(leading.select(*keys)).distinct().join(leading, keys).join(posts, "post_id")
    newest = [F.desc("ts_ms"), F.desc("post_id")]
    return rank_within(behind, keys, newest, k).select(
        "lang", "hashtag_rank", "hashtag", "counter", F.col("rank").alias("post_rank"), "post_id", "ts_ms",
        "user_name", "text")

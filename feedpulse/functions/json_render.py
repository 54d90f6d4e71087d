"""JSON renderings of records under the field names the feed's consumers expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def post_json(prefix: str = "") -> Column:
    """A post as a JSON object; keys whose value is null are left out.

    Keys: tweetId, text, userId, userName, language, timestampMs, hashtags.
    Null elements inside ``hashtags`` stay as JSON nulls.
    """
    c = (lambda name: F.col(f"{prefix}{name}"))
    return F.to_json(F.struct(
        c("post_id").alias("tweetId"),
        c("text").alias("text"),
        c("user_id").alias("userId"),
        c("user_name").alias("userName"),
        c("lang").alias("language"),
        c("ts_ms").alias("timestampMs"),
        c("hashtags").alias("hashtags"),
    ), {"ignoreNullFields": "true"})


def hashtag_count_json() -> Column:
    """A stored hashtag total as ``{"hashTag": ..., "lang": ..., "count": ...}``."""
    return F.to_json(F.struct(
        F.col("hashtag").alias("hashTag"),
        F.col("lang").alias("lang"),
        F.col("counter").alias("count"),
    ))

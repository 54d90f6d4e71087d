"""The first posts of every interval, rendered as JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.json_render import post_json
from feedpulse.functions.windows import floor_to

PREVIEW_COLUMNS = ["window_start_ms", "window_end_ms", "rank", "json"]


def post_json_rows(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", post_json().alias("json"))


def post_preview(posts: DataFrame, size_ms: int = 10_000, k: int = 10) -> DataFrame:
    """Ranks 1..k of each tumbling window, ordered by time, id, then the JSON text.

    Candidates are cut on (time, id) first, with ties kept, so JSON is rendered only
    for rows that can still make the top k; repeated rows take separate ranks.
    """
    start = floor_to(F.col("ts_ms"), size_ms)
    by_window = Window.partitionBy("window_start_ms")
    candidates = (posts.withColumn("window_start_ms", start)
                  .withColumn("_cut", F.rank().over(by_window.orderBy("ts_ms", "post_id")))
                  .where(F.col("_cut") <= k)
                  .withColumn("json", post_json()))
    ranked = candidates.withColumn(
        "rank", F.row_number().over(by_window.orderBy("ts_ms", "post_id", "json")).cast("bigint"))
    return (ranked.where(F.col("rank") <= k)
            .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms).cast("bigint"))
            .select(*PREVIEW_COLUMNS))

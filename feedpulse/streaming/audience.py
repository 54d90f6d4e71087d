"""How many accounts post in each language per hour and day.

One relay account can lead a ranking by posts; counting accounts shows how many people a
language really has.  Who posted what is kept as distinct (account, post) pairs, so a post that
is delivered again, in whatever micro-batch, counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.windows import duration_ms, floor_to
from feedpulse.operators.joins import small_side
from feedpulse.streaming.jobs import DEFAULT_DELAY, Grain, StreamRun
from feedpulse.streaming.window_store import WindowStore


def audience(pairs: DataFrame) -> DataFrame:
    """Accounts, posts and the busiest account's posts per window and language.

    ``pairs``: window_start_ms, language_name, user_id, post_id; repeats count once.  Accounts
    are told apart by id.
    """
    window = ["window_start_ms", "language_name"]
    post = [*window, "post_id"]
    # One sort by post brings repeats of a pair and the accounts of a post side by side.
    by_post = Window.partitionBy(*post).orderBy("user_id")
    first = F.row_number().over(by_post) == 1
    repeated = F.col("user_id").eqNullSafe(F.lag("user_id").over(by_post))
    seen = pairs.select(*post, "user_id").dropna(subset=window) \
        .withColumns({"first": first, "repeated": repeated}).where(F.col("first") | ~F.col("repeated"))
    # A post that several accounts have counts for each of them, but once in all.
    accounts = seen.groupBy(*window, "user_id").agg(F.count("*").alias("n"), F.count_if("first").alias("n_first"))
    return accounts.groupBy(*window).agg(F.count("*").alias("n_accounts"), F.sum("n_first").alias("n_posts"),
                                         F.max("n").alias("top_account_posts"))


def audience_grain(spark: SparkSession, run: StreamRun, languages: DataFrame, label: str, size: str,
                   delay: str = DEFAULT_DELAY) -> Grain:
    """Windows of ``size``; ``languages`` holds (lang, language_name) pairs."""
    size_ms = duration_ms(size)
    lookup = small_side(languages)
    columns = ["language_name", "user_id", "post_id"]

    def partials(batch: DataFrame) -> DataFrame:
        return batch.join(lookup, "lang").select(floor_to(F.col("ts_ms"), size_ms).alias("_pane"), *columns).distinct()

    store = WindowStore(spark, f"{run.output}/{label}", size_ms, size_ms, duration_ms(delay),
                        "_pane bigint, language_name string, user_id bigint, post_id bigint", audience,
                        combine=DataFrame.distinct)
    return Grain(label, store, partials, ["window_start_ms", "language_name"], ["lang", "ts_ms", "user_id", "post_id"])

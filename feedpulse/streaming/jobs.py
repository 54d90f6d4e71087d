"""Streaming jobs: landed files in, windowed rankings, volumes, previews and the store out.

Every job reads its source with Structured Streaming and handles each micro-batch in
``foreachBatch`` with the same operators the batch jobs use.  Results of closed
windows are appended to a :class:`WindowStore` folder; late rows re-emit their
window under a newer version rather than being dropped.  Jobs run to the end of the
available input (``availableNow``) by default; pass ``continuous=True`` to keep
polling on a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.json_render import post_json
from feedpulse.functions.windows import duration_ms, floor_to, pane_ms, with_window_end
from feedpulse.operators.hashtag_store import HashtagStore
from feedpulse.operators.hashtags import hashtag_occurrences
from feedpulse.operators.ingest import convert_statuses, read_post_table, with_post_day
from feedpulse.operators.joins import small_side
from feedpulse.operators.post_archive import PostArchive
from feedpulse.operators.ranking import (LANGUAGE_COLUMNS, USER_COLUMNS, pane_counts,
                                         rank_within)
from feedpulse.operators.volume import zero_filled
from feedpulse.schemas import POST_SCHEMA, STATUS_LINES_SCHEMA
from feedpulse.sources.files import stream_feed_lines
from feedpulse.sources.versioned import VersionedFolder
from feedpulse.streaming.window_store import WindowStore, batch_version

BatchHandler = Callable[[DataFrame, int], None]

# Allowed lateness before a window is first reported; later rows still count and
# re-emit their window.
DEFAULT_DELAY = "15 minutes"


@dataclass
class StreamRun:
    """Where a streaming job keeps its progress and its results."""
    checkpoint: str
    output: str
    max_files_per_trigger: int | None = None
    continuous: bool = False
    trigger_interval: str = "20 seconds"
    print_rows: int = 0
    compact_every: int = 50


# -- sources ---------------------------------------------------------------------

def stream_posts(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Landed post files (Parquet) as a stream, oldest file first."""
    reader = spark.readStream.schema(POST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_status_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                        ) -> DataFrame:
    """Landed status-line files (Parquet, with ``received_at``) as a stream."""
    reader = spark.readStream.schema(STATUS_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_converted_feed(spark: SparkSession, feed_dir: str, run: StreamRun) -> DataFrame:
    """Landed JSON lines, converted to posts as they arrive; bad statuses are skipped."""
    return convert_statuses(stream_feed_lines(spark, feed_dir, run.max_files_per_trigger))


# -- driving a stream --------------------------------------------------------------

def run_stream(stream: DataFrame, handler: BatchHandler, run: StreamRun, name: str) -> None:
    """Run ``handler`` on every micro-batch; returns when the available input is done."""
    writer = (stream.writeStream.queryName(name).foreachBatch(handler)
              .option("checkpointLocation", run.checkpoint))
    writer = (writer.trigger(processingTime=run.trigger_interval) if run.continuous
              else writer.trigger(availableNow=True))
    query = writer.start()
    query.awaitTermination()


def _show(rows: DataFrame, order: Sequence[str], run: StreamRun, title: str,
          per: Sequence[str] = ("window_start_ms",)) -> None:
    """Print the first rows of every window (of every ``per``), one partition at a time."""
    if run.print_rows:
        in_window = Window.partitionBy(*per).orderBy(*order)
        shown = rows.withColumn("_row", F.row_number().over(in_window)) \
            .where(F.col("_row") <= run.print_rows).drop("_row")
        print(f"-- {title}")
        print(" | ".join(rows.columns))
        for row in shown.orderBy(*order).toLocalIterator():
            print(" | ".join(map(str, row)))


# -- windowed rankings -------------------------------------------------------------

def _finish_counts(keys: Sequence[str], size_ms: int, rank: Callable[[DataFrame], DataFrame]):
    def finish(expanded: DataFrame) -> DataFrame:
        counts = expanded.groupBy("window_start_ms", *keys).agg(F.sum("n").alias("n_posts"))
        return rank(with_window_end(counts, size_ms))
    return finish


def _sum_panes(keys: Sequence[str]):
    def combine(partials: DataFrame) -> DataFrame:
        return partials.groupBy("_pane", *keys).agg(F.sum("n").cast("bigint").alias("n"))
    return combine


def language_store(spark: SparkSession, path: str, size_ms: int, slide_ms: int, k: int | None,
                   delay_ms: int) -> WindowStore:
    def rank(counts: DataFrame) -> DataFrame:
        order = [F.col("n_posts").desc(), F.col("language_name").asc()]
        return rank_within(counts, ["window_start_ms"], order, k).select(*LANGUAGE_COLUMNS)
    return WindowStore(spark, path, size_ms, slide_ms, delay_ms,
                       "_pane bigint, language_name string, n bigint",
                       _finish_counts(["language_name"], size_ms, rank),
                       combine=_sum_panes(["language_name"]))


def language_partials(batch: DataFrame, lookup: DataFrame, pane: int, time_col: str) -> DataFrame:
    """Per-pane counts by language name; ``lookup`` already carries its join hint.

    Two codes sharing a name leave two rows for one (pane, name); windows sum them.
    """
    per_code = pane_counts(batch.where(F.col("lang").isNotNull()), ["lang"], pane, time_col)
    return per_code.join(lookup, "lang", "inner").select("_pane", "language_name", "n")


def user_store(spark: SparkSession, path: str, size_ms: int, slide_ms: int, k: int | None,
               delay_ms: int) -> WindowStore:
    def rank(counts: DataFrame) -> DataFrame:
        order = [F.col("n_posts").desc(), F.col("user_name").asc()]
        return rank_within(counts, ["window_start_ms"], order, k).select(*USER_COLUMNS)
    return WindowStore(spark, path, size_ms, slide_ms, delay_ms,
                       "_pane bigint, user_name string, n bigint",
                       _finish_counts(["user_name"], size_ms, rank),
                       combine=_sum_panes(["user_name"]))


def user_partials(batch: DataFrame, lookup: DataFrame, code: str, pane: int, time_col: str
                  ) -> DataFrame:
    """Per-pane counts by display name in one language; ``lookup`` holds that code's rows."""
    named = batch.where((F.col("lang") == F.lit(code)) & F.col("user_name").isNotNull()
                        & (F.col("user_name") != ""))
    per_user = pane_counts(named, ["lang", "user_name"], pane, time_col)
    return per_user.join(lookup, "lang", "inner").select("_pane", "user_name", "n")


def volume_store(spark: SparkSession, path: str, size_ms: int, slide_ms: int, delay_ms: int
                 ) -> WindowStore:
    def finish(expanded: DataFrame) -> DataFrame:
        counts = expanded.groupBy("window_start_ms").agg(F.sum("n").alias("n_posts"))
        return with_window_end(counts, size_ms).select("window_start_ms", "window_end_ms", "n_posts")
    return WindowStore(spark, path, size_ms, slide_ms, delay_ms, "_pane bigint, n bigint", finish,
                       combine=_sum_panes([]))


def preview_store(spark: SparkSession, path: str, size_ms: int, k: int, delay_ms: int) -> WindowStore:
    def finish(expanded: DataFrame) -> DataFrame:
        order = Window.partitionBy("window_start_ms").orderBy("ts_ms", "post_id", "json")
        ranked = expanded.withColumn("rank", F.row_number().over(order).cast("bigint"))
        return with_window_end(ranked.where(F.col("rank") <= k), size_ms) \
            .select("window_start_ms", "window_end_ms", "rank", "json")
    def combine(partials: DataFrame) -> DataFrame:
        keep = F.row_number().over(Window.partitionBy("_pane").orderBy("ts_ms", "post_id", "json"))
        return partials.withColumn("_keep", keep).where(F.col("_keep") <= k).drop("_keep")

    return WindowStore(spark, path, size_ms, size_ms, delay_ms,
                       "_pane bigint, ts_ms bigint, post_id bigint, json string", finish,
                       combine=combine)


def preview_partials(batch: DataFrame, size_ms: int, k: int) -> DataFrame:
    """The batch's own first k rows per window: a superset of what they add to the top k."""
    with_pane = batch.withColumn("_pane", floor_to(F.col("ts_ms"), size_ms))
    cut = F.rank().over(Window.partitionBy("_pane").orderBy("ts_ms", "post_id"))
    candidates = with_pane.withColumn("_cut", cut).where(F.col("_cut") <= k) \
        .withColumn("json", post_json())
    keep = F.row_number().over(Window.partitionBy("_pane").orderBy("ts_ms", "post_id", "json"))
    return candidates.withColumn("_keep", keep).where(F.col("_keep") <= k) \
        .select("_pane", "ts_ms", "post_id", "json")


@dataclass
class Grain:
    """One windowed output of a stream: a name, a store, and how a batch feeds it.

    ``columns`` names the post columns that ``partials`` reads; empty stands for all.
    """
    name: str
    store: WindowStore
    partials: Callable[[DataFrame], DataFrame]
    order: Sequence[str]
    columns: Sequence[str] = ()
    # What has rows of its own to print: a window, or a window's language.
    per: Sequence[str] = ("window_start_ms",)


def run_windowed(spark: SparkSession, stream: DataFrame, grains: Sequence[Grain], run: StreamRun,
                 name: str) -> None:
    """Feed every grain from each micro-batch of one source; drain at the end of input."""
    # A micro-batch arrives with all its columns computed, so those that no grain reads are dropped here.
    stream = stream.select(*sorted({c for grain in grains for c in grain.columns or stream.columns}))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if len(grains) > 1:
            batch = batch.persist()
        try:
            for grain in grains:
                emitted = grain.store.add_batch(grain.partials(batch), batch_id)
                _show(emitted, grain.order, run, f"{name} {grain.name} batch {batch_id}", grain.per)
                # batches before this one are committed, so their versions can be folded
                if run.compact_every and batch_id and batch_id % run.compact_every == 0:
                    grain.store.compact(batch_version(batch_id - 1))
        finally:
            if len(grains) > 1:
                batch.unpersist()

    run_stream(stream, handle, run, name)
    if not run.continuous:
        for grain in grains:
            drained = grain.store.drain()
            if drained is not None:
                _show(drained, grain.order, run, f"{name} {grain.name} end of input", grain.per)


def language_grain(spark: SparkSession, run: StreamRun, pairs: DataFrame, size: str, slide: str,
                   k: int | None, label: str = "window", time_col: str = "ts_ms",
                   delay: str = DEFAULT_DELAY) -> Grain:
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    pane = pane_ms(size_ms, slide_ms)
    store = language_store(spark, f"{run.output}/{label}", size_ms, slide_ms, k, duration_ms(delay))
    lookup = small_side(pairs)
    return Grain(label, store, lambda b: language_partials(b, lookup, pane, time_col),
                 ["window_start_ms", "rank"], ["lang", time_col])


def user_grain(spark: SparkSession, run: StreamRun, pairs: DataFrame, code: str, size: str,
               slide: str, k: int | None, label: str = "window",
               delay: str = DEFAULT_DELAY) -> Grain:
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    pane = pane_ms(size_ms, slide_ms)
    store = user_store(spark, f"{run.output}/{label}", size_ms, slide_ms, k, duration_ms(delay))
    lookup = small_side(pairs.where(F.col("lang") == F.lit(code)).select("lang"))
    return Grain(label, store, lambda b: user_partials(b, lookup, code, pane, "ts_ms"),
                 ["window_start_ms", "rank"], ["lang", "user_name", "ts_ms"])


def volume_grain(spark: SparkSession, run: StreamRun, size: str, slide: str, label: str,
                 delay: str = DEFAULT_DELAY) -> Grain:
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    pane = pane_ms(size_ms, slide_ms)
    store = volume_store(spark, f"{run.output}/{label}", size_ms, slide_ms, duration_ms(delay))
    return Grain(label, store, lambda b: pane_counts(b.select("ts_ms"), [], pane),
                 ["window_start_ms"], ["ts_ms"])


def preview_grain(spark: SparkSession, run: StreamRun, size: str = "10 seconds", k: int = 10,
                  delay: str = DEFAULT_DELAY) -> Grain:
    size_ms = duration_ms(size)
    store = preview_store(spark, f"{run.output}/preview", size_ms, k, duration_ms(delay))
    return Grain("preview", store, lambda b: preview_partials(b, size_ms, k),
                 ["window_start_ms", "rank"])


def trending_store(spark: SparkSession, path: str, size_ms: int, slide_ms: int, k: int,
                   delay_ms: int) -> WindowStore:
    keys = ["lang", "hashtag"]

    def finish(expanded: DataFrame) -> DataFrame:
        uses = expanded.groupBy("window_start_ms", *keys).agg(F.sum("n").alias("n_uses"))
        order = [F.desc("n_uses"), F.desc("hashtag")]
        return with_window_end(rank_within(uses, ["window_start_ms", "lang"], order, k), size_ms) \
            .select("window_start_ms", "window_end_ms", "lang", "rank", "hashtag", "n_uses")
    return WindowStore(spark, path, size_ms, slide_ms, delay_ms,
                       "_pane bigint, lang string, hashtag string, n bigint", finish,
                       combine=_sum_panes(keys))


def trending_grain(spark: SparkSession, run: StreamRun, size: str = "60 seconds",
                   slide: str = "20 seconds", k: int = 10, delay: str = DEFAULT_DELAY) -> Grain:
    """The k leading hashtags of every language and window; repeated uses and posts count again."""
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    pane = pane_ms(size_ms, slide_ms)
    store = trending_store(spark, f"{run.output}/trending", size_ms, slide_ms, k, duration_ms(delay))
    return Grain("trending", store,
                 lambda b: pane_counts(hashtag_occurrences(b, "ts_ms"), ["lang", "hashtag"], pane),
                 ["window_start_ms", "lang", "rank"], ["post_id", "user_id", "lang", "hashtags", "ts_ms"],
                 per=["window_start_ms", "lang"])


def grain_results(grains: Sequence[Grain], zero_fill: dict[str, tuple[int, int]] | None = None
                  ) -> DataFrame:
    """Newest results of every grain, tagged by grain name when there are several."""
    frames = []
    for grain in grains:
        rows = grain.store.results()
        if zero_fill and grain.name in zero_fill:
            rows = zero_filled(rows, *zero_fill[grain.name])
        if len(grains) > 1:
            rows = rows.select(F.lit(grain.name).alias("grain"), *rows.columns)
        frames.append(rows)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# -- ingest and the hashtag store ------------------------------------------------------

def run_ingest(spark: SparkSession, lines: DataFrame, run: StreamRun) -> DataFrame:
    """Append converted posts to the post table, partitioned by creation day.

    The file sink's log makes the appends exactly-once across restarts.
    """
    writer = (with_post_day(convert_statuses(lines)).writeStream.format("parquet")
              .partitionBy("day")
              .option("path", run.output).option("checkpointLocation", run.checkpoint)
              .outputMode("append"))
    writer = (writer.trigger(processingTime=run.trigger_interval) if run.continuous
              else writer.trigger(availableNow=True))
    writer.start().awaitTermination()
    return read_post_table(spark, run.output)


def run_hashtag_store(spark: SparkSession, posts: DataFrame, store: HashtagStore, run: StreamRun
                      ) -> DataFrame:
    """Upsert every micro-batch's hashtag uses into the store; a replayed batch counts once."""
    store.bind_checkpoint(run.checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.apply_posts(batch, f"stream-{batch_id:012d}")
        if run.compact_every and batch_id % run.compact_every == run.compact_every - 1:
            store.fold()
        if run.print_rows:
            print(f"-- hashtag store batch {batch_id}")

    run_stream(posts, handle, run, "hashtag_store")
    return store.read()


def run_post_archive(lines: DataFrame, archive: PostArchive, run: StreamRun) -> DataFrame:
    """Upsert every micro-batch of landed lines into the archive; a replayed one changes nothing."""
    archive.bind_checkpoint(run.checkpoint)
    run_stream(convert_statuses(lines, keep=("line_id",)), archive.apply, run, "post_archive")
    return archive.read()


def run_processing_time_languages(spark: SparkSession, posts: DataFrame, pairs: DataFrame,
                                  run: StreamRun, size: str = "20 seconds") -> DataFrame:
    """Language counts per interval of wall-clock processing time, as posts are received.

    This batching is not repeatable: the window is the time the micro-batch ran,
    not when the post was written.
    """
    size_ms = duration_ms(size)
    lookup = small_side(pairs)
    folder = VersionedFolder(spark, run.output,
                             "window_start_ms bigint, language_name string, n_posts bigint",
                             "batch_id", "bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("_arrival_ms", F.unix_millis(F.current_timestamp()))
        counts = (language_partials(stamped, lookup, size_ms, "_arrival_ms")
                  .select(F.col("_pane").alias("window_start_ms"), "language_name",
                          F.col("n").alias("n_posts")))
        folder.write(counts, batch_id)
        _show(counts, ["window_start_ms", "language_name"], run, f"batch {batch_id}")

    run_stream(posts, handle, run, "processing_time_languages")
    counts = folder.read()
    if counts is None:
        return spark.createDataFrame(
            [], "window_start_ms bigint, window_end_ms bigint, language_name string, n_posts bigint")
    totals = counts.groupBy("window_start_ms", "language_name") \
        .agg(F.sum("n_posts").cast("bigint").alias("n_posts"))
    return with_window_end(totals, size_ms).select(
        "window_start_ms", "window_end_ms", "language_name", "n_posts")

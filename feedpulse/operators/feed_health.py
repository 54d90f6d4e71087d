"""Health of the landed feed per interval of landing: volume, failures, repeats and delays."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.windows import floor_to
from feedpulse.operators.ingest import status_outcomes
from feedpulse.operators.joins import small_side
from feedpulse.operators.volume import window_spine
from feedpulse.sources.tables import written

# Delays are first counted in ranges of 2^12 ms, then one by one in the ranges that matter.
_RANGE_BITS = 12


def exact_percentiles(rows: DataFrame, group: str, value: str, wanted: Mapping[str, int]) -> DataFrame:
    """``group`` and, for each name in ``wanted``, the smallest value that so many percent don't exceed.

    Values are counted, never gathered: ranges of values first, which shows the range that holds
    each percentile, then the single values of these ranges.  A group with most of the rows is
    thus counted by all tasks, and none holds its values.  ``value`` is an integer without nulls;
    ``rows`` are read twice.
    """
    in_order = Window.partitionBy(group, "name").orderBy("part")

    def chosen(counts: DataFrame) -> DataFrame:
        """The part that holds the row of the wanted place, and that row's place inside it."""
        upto = F.sum("n").over(in_order)
        return (counts.withColumn("upto", upto).where((F.col("upto") >= F.col("place"))
                                                      & (F.col("upto") - F.col("n") < F.col("place")))
                .select(group, "name", "part", (F.col("place") - F.col("upto") + F.col("n")).alias("place")))

    whole = Window.partitionBy(group)
    names = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(percent).alias("percent"))
                                for name, percent in wanted.items()]))
    ranges = (rows.groupBy(group, F.shiftright(value, _RANGE_BITS).alias("part")).agg(F.count("*").alias("n"))
              .withColumn("total", F.sum("n").over(whole)).select("*", names.alias("w"))
              .select(group, "w.name", "part", "n",
                      F.ceil(F.col("total") * F.col("w.percent") / 100).alias("place")))
    found = chosen(ranges).withColumnRenamed("part", "range")
    single = rows.select(group, F.col(value).alias("part"), F.shiftright(value, _RANGE_BITS).alias("range")) \
        .join(small_side(found), [group, "range"]) \
        .groupBy(group, "name", "part", "place").agg(F.count("*").alias("n"))
    return chosen(single).groupBy(group).pivot("name", list(wanted)).agg(F.first("part"))


def feed_health(lines: DataFrame, size_ms: int = 60_000) -> DataFrame:
    """One row per interval of ``received_at``, from the first with a line to the last.

    ``n_lines`` counts all lines, ``n_rejected`` those that don't convert, ``n_redelivered``
    converted ones whose post came with a lower ``line_id`` before, in whatever interval.  A
    converted line's delay is its landing time minus the post's creation time.
    """
    received = F.unix_millis("received_at")
    facts = written(status_outcomes(lines, keep=("line_id", "received_at")).select(
        floor_to(received, size_ms).alias("window_start_ms"), "line_id", "post_id",
        (received - F.col("ts_ms")).alias("delay"), F.col("reason").isNull().alias("converted")), "feed-health")
    converted = facts.where("converted")
    counts = facts.groupBy("window_start_ms").agg(
        F.count("*").alias("n_lines"), F.count_if(~F.col("converted")).alias("n_rejected"),
        F.count_if("converted").alias("n_converted"), F.max(F.when(F.col("converted"), F.col("delay"))).alias("max_delay_ms"))
    # Every post is first seen in one interval; its other converted lines are redelivered.
    first_seen = (converted.groupBy("post_id").agg(F.min(F.struct("line_id", "window_start_ms")).alias("first"))
                  .groupBy(F.col("first.window_start_ms").alias("window_start_ms")).agg(F.count("*").alias("n_first")))
    delays = exact_percentiles(converted, "window_start_ms", "delay", {"median_delay_ms": 50, "p99_delay_ms": 99})

    def count(name: str):
        return F.coalesce(F.col(name), F.lit(0).cast("bigint"))

    return (window_spine(counts, size_ms, "n_lines").join(counts, "window_start_ms", "left")
            .join(first_seen, "window_start_ms", "left").join(delays, "window_start_ms", "left")
            .select("window_start_ms", count("n_lines").alias("n_lines"), count("n_rejected").alias("n_rejected"),
                    (count("n_converted") - count("n_first")).alias("n_redelivered"),
                    "median_delay_ms", "p99_delay_ms", "max_delay_ms"))

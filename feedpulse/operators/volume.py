"""Post volume per window, with empty windows between the first and last shown as zero."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.windows import pane_ms
from feedpulse.operators.ranking import pane_counts, panes_to_windows

# Windows generated per spine block; blocks are spread over tasks before expanding.
SPINE_BLOCK = 4096


def window_spine(counts: DataFrame, slide_ms: int, count: str = "n_posts") -> DataFrame:
    """Every window start from the first to the last start in ``counts``, step ``slide_ms``.

    Built in two levels (blocks, then windows inside each block) so a long time
    range is expanded by many tasks rather than one.  ``count`` names the column of counts.
    """
    step = F.lit(slide_ms).cast("bigint")
    block = F.lit(slide_ms * SPINE_BLOCK).cast("bigint")
    # The bounds read the same columns and filter as the join that follows, though no count is 0
    # and no start null: Spark then shuffles windows once for both and scans the rows once.
    start = F.when(F.col(count) > 0, F.col("window_start_ms"))
    bounds = counts.where(F.col("window_start_ms").isNotNull()).agg(F.min(start).alias("lo"), F.max(start).alias("hi"))
    blocks = (bounds.where(F.col("lo").isNotNull())
              .select(F.explode(F.sequence("lo", "hi", block)).alias("block_start"), "hi")
              .repartition("block_start"))
    block_end = F.least(F.col("block_start") + block - step, F.col("hi"))
    return blocks.select(F.explode(F.sequence("block_start", block_end, step)).alias("window_start_ms"))


def zero_filled(counts: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    spine = window_spine(counts, slide_ms)
    filled = spine.join(counts.select("window_start_ms", "n_posts"), "window_start_ms", "left")
    return filled.select(
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(size_ms).cast("bigint")).alias("window_end_ms"),
        F.coalesce(F.col("n_posts"), F.lit(0).cast("bigint")).alias("n_posts"))


def post_volume(posts: DataFrame, size_ms: int, slide_ms: int, time_col: str = "ts_ms",
                fill_empty: bool = True) -> DataFrame:
    """Posts per epoch-aligned window; every row with a time counts, repeats included."""
    timed = posts.select(time_col).where(F.col(time_col).isNotNull())
    panes = pane_counts(timed, [], pane_ms(size_ms, slide_ms), time_col)
    counts = panes_to_windows(panes, [], size_ms, slide_ms)
    if not fill_empty:
        return counts.select("window_start_ms", "window_end_ms", "n_posts")
    return zero_filled(counts, size_ms, slide_ms)

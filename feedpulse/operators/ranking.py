"""Windowed counts per key and top-k per window.

Counting runs in two steps so hot keys and hot windows never meet in one task:
rows are first counted per (pane, key) — a partial aggregate that Spark combines
map-side — and only those small per-pane counts are joined to the lookup and
expanded into sliding windows.  Ranking is a ``row_number`` per window, which
Spark turns into a per-partition group limit before the shuffle when a cut is set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.windows import expand_to_windows, floor_to, pane_ms, with_window_end
from feedpulse.operators.joins import join_small
from feedpulse.operators.numbering import numbered

LANGUAGE_COLUMNS = ["window_start_ms", "window_end_ms", "rank", "language_name", "n_posts"]
USER_COLUMNS = ["window_start_ms", "window_end_ms", "rank", "n_posts", "user_name"]


def pane_counts(rows: DataFrame, keys: Sequence[str], pane: int, time_col: str = "ts_ms"
                ) -> DataFrame:
    """Rows counted per (pane start, keys) as ``_pane, keys..., n``."""
    return (rows.groupBy(floor_to(F.col(time_col), pane).alias("_pane"), *keys)
            .agg(F.count(F.lit(1)).alias("n")))


def panes_to_windows(panes: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int
                     ) -> DataFrame:
    """Sum per-pane counts ``n`` into every covering window as ``n_posts``.

    Rows may repeat a (pane, keys) pair, as after a lookup join where two codes
    share a name; the window aggregation merges them.
    """
    expanded = expand_to_windows(panes, "_pane", size_ms, slide_ms)
    counted = expanded.groupBy("window_start_ms", *keys).agg(F.sum("n").alias("n_posts"))
    return with_window_end(counted, size_ms)


def rank_within(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column],
                k: int | None) -> DataFrame:
    """Add ``rank`` (1, 2, ...) per partition in ``order``; keep ranks up to ``k`` if given."""
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        .cast("bigint"))
    return ranked.where(F.col("rank") <= k) if k else ranked


def language_counts(posts: DataFrame, pairs: DataFrame, size_ms: int, slide_ms: int,
                    time_col: str = "ts_ms") -> DataFrame:
    """Posts per (window, language_name): one count per matching lookup row.

    Codes sharing a name merge; null, empty and unknown codes drop out at the join.
    """
    pane = pane_ms(size_ms, slide_ms)
    per_code = pane_counts(posts.where(F.col("lang").isNotNull()), ["lang"], pane, time_col)
    named = join_small(per_code, pairs, "lang", "inner", what="language lookup")
    return panes_to_windows(named.select("_pane", "language_name", "n"), ["language_name"],
                            size_ms, slide_ms)


def top_languages(counts: DataFrame, k: int | None) -> DataFrame:
    """Rank names per window by count descending, then name ascending."""
    order = [F.col("n_posts").desc(), F.col("language_name").asc()]
    return rank_within(counts, ["window_start_ms"], order, k).select(*LANGUAGE_COLUMNS)


def _named_posts(posts: DataFrame) -> DataFrame:
    """Posts with a display name; a blank name is a name, null and empty are not."""
    return posts.where(F.col("user_name").isNotNull() & (F.col("user_name") != ""))


def user_counts(posts: DataFrame, pairs: DataFrame, code: str, size_ms: int, slide_ms: int,
                time_col: str = "ts_ms") -> DataFrame:
    """Posts per (window, user_name) in one language code, namesakes merged.

    The lookup acts as a filter that keeps its multiplicity: a code on two lookup
    rows counts each post twice, an absent code gives no rows.
    """
    pane = pane_ms(size_ms, slide_ms)
    lookup = pairs.where(F.col("lang") == F.lit(code)).select("lang")
    in_lang = _named_posts(posts.where(F.col("lang") == F.lit(code)))
    per_user = pane_counts(in_lang, ["lang", "user_name"], pane, time_col)
    matched = join_small(per_user, lookup, "lang", "inner", what="language lookup")
    return panes_to_windows(matched.select("_pane", "user_name", "n"), ["user_name"],
                            size_ms, slide_ms)


def top_users(counts: DataFrame, k: int | None, by_lang: bool = False) -> DataFrame:
    """Rank display names per window by count descending, then name ascending.

    Without a cut a window can hold very many names; they are numbered by ranges, not in one task.
    """
    order = [F.col("n_posts").desc(), F.col("user_name").asc()]
    parts = ["lang", "window_start_ms"] if by_lang else ["window_start_ms"]
    cols = (["lang"] if by_lang else []) + USER_COLUMNS
    if k is None:
        return numbered(counts, order, within=parts).select(*cols)
    return rank_within(counts, parts, order, k).select(*cols)


def user_counts_all_languages(posts: DataFrame, pairs: DataFrame, size_ms: int, slide_ms: int,
                              time_col: str = "ts_ms") -> DataFrame:
    """Posts per (lang, window, user_name) for every lookup code at once."""
    pane = pane_ms(size_ms, slide_ms)
    per_user = pane_counts(_named_posts(posts.where(F.col("lang").isNotNull())),
                           ["lang", "user_name"], pane, time_col)
    matched = join_small(per_user, pairs.select("lang"), "lang", "inner", what="language lookup")
    return panes_to_windows(matched, ["lang", "user_name"], size_ms, slide_ms)

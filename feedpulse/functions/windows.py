"""Epoch-aligned event-time windows over millisecond timestamps.

A window is ``[start, start + size)`` with ``start`` a multiple of ``slide``.  Counts are
taken per *pane* first: panes of ``gcd(size, slide)`` ms tile the time line, every
window is a whole number of panes, and a pane lies entirely inside or outside each
window.  Aggregating rows into panes before expanding them into windows keeps the
expansion proportional to the number of (pane, key) groups rather than to rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS_MS = {"ms": 1, "millisecond": 1, "s": 1000, "second": 1000, "sec": 1000,
             "m": 60_000, "min": 60_000, "minute": 60_000, "h": 3_600_000, "hour": 3_600_000,
             "d": 86_400_000, "day": 86_400_000}


def duration_ms(value: int | str) -> int:
    """Milliseconds of ``20000``, ``"20 seconds"``, ``"1 minute"`` or ``"500 ms"``."""
    if isinstance(value, int):
        return value
    match = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", value.lower())
    if not match or match.group(2) not in _UNITS_MS:
        raise ValueError(f"unsupported duration: {value!r}")
    return int(match.group(1)) * _UNITS_MS[match.group(2)]


def pane_ms(size_ms: int, slide_ms: int) -> int:
    if size_ms <= 0 or slide_ms <= 0:
        raise ValueError("window size and slide must be positive")
    return math.gcd(size_ms, slide_ms)


def floor_to(ts_ms: Column, step_ms: int) -> Column:
    """Start of the epoch-aligned step holding ``ts_ms`` (works before 1970 too)."""
    return ts_ms - F.pmod(ts_ms, F.lit(step_ms).cast("bigint"))


def window_starts_of_pane(pane_start: Column, pane: int, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every window that covers the pane ``[p, p + pane)``."""
    last = floor_to(pane_start, slide_ms)
    # smallest multiple of slide that is > p + pane - size - 1, i.e. >= p + pane - size
    lowest = pane_start + F.lit(pane - size_ms).cast("bigint")
    first = lowest + F.pmod(F.lit(0).cast("bigint") - lowest, F.lit(slide_ms).cast("bigint"))
    return F.sequence(first, last, F.lit(slide_ms).cast("bigint"))


def expand_to_windows(panes: DataFrame, pane_col: str, size_ms: int, slide_ms: int) -> DataFrame:
    """Replace ``pane_col`` by ``window_start_ms``, one row per covering window."""
    pane = pane_ms(size_ms, slide_ms)
    if size_ms == slide_ms:
        return panes.withColumnRenamed(pane_col, "window_start_ms")
    starts = window_starts_of_pane(F.col(pane_col), pane, size_ms, slide_ms)
    return panes.withColumn("window_start_ms", F.explode(starts)).drop(pane_col)


def spans_around(values: Iterable[int], reach: int, most: int = 64) -> list[tuple[int, int]]:
    """Ranges (inclusive) that hold everything within ``reach`` of a value, ``most`` at most.

    Ranges that overlap are one; if there are still too many, the nearest are joined, and the
    result holds more than it must.
    """
    ordered = sorted(set(values))
    gaps = sorted(((b - a, i) for i, (a, b) in enumerate(zip(ordered, ordered[1:])) if b - a > 2 * reach),
                  reverse=True)[:most - 1]
    ends = sorted(i for _, i in gaps) + [len(ordered) - 1]
    starts = [0] + [i + 1 for i in ends[:-1]]
    return [(ordered[a] - reach, ordered[b] + reach) for a, b in zip(starts, ends)] if ordered else []


def with_window_end(df: DataFrame, size_ms: int) -> DataFrame:
    return df.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms).cast("bigint"))

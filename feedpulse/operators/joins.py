"""Joins against small lookups, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 200_000


def small_side(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` with a broadcast hint if it holds at most ``max_rows`` rows.

    The row count is measured (a cheap job over the lookup); beyond the bound the
    lookup is returned unhinted and the planner shuffles both sides of the join,
    with adaptive execution free to switch to a broadcast once it sees real sizes.
    """
    return F.broadcast(small) if small.count() <= max_rows else small


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str,
               what: str = "lookup", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` to a lookup, broadcasting the lookup only when it is proven small.

    The row count is measured first (a cheap job over the lookup).  Beyond the bound
    the join is left to the planner, which shuffles both sides; adaptive execution
    may still switch to a broadcast once it sees the real sizes.
    """
    if small.isStreaming:
        return big.join(small, on, how)
    return big.join(small_side(small, max_rows), on, how)

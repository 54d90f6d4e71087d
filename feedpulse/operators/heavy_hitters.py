"""Approximate heaviest (hashtag, lang) pairs with a deterministic error bound.

Each task folds its rows into a Misra-Gries summary of at most ``counters`` entries
(Arrow batches in, pandas counting, bounded memory).  Summaries are mergeable: summed
per key across tasks, an estimate never exceeds the true count and falls short of it
by at most ``N / (counters + 1)``, where N is the number of rows.  Only the summaries
cross the shuffle, so its size depends on the number of tasks, not on the number of
distinct tags.

With ``counters + 1 >= 1 / error``, listing the pairs whose estimate reaches
``(support - error) * N`` lists every pair at or above ``support * N`` and no pair
below ``(support - error) * N``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's task code by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_SCHEMA = "hashtag string, lang string, est bigint"


def _prune(summary: pd.Series, counters: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (counters+1)-th largest count, keep positives."""
    if len(summary) <= counters:
        return summary
    cut = summary.nlargest(counters + 1).iloc[-1]
    reduced = summary - cut
    return reduced[reduced > 0]


def _summarize(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: pd.Series | None = None
        total = 0
        for batch in batches:
            if batch.empty:
                continue
            total += len(batch)
            counts = batch.groupby(["hashtag", "lang"], sort=False).size()
            merged = counts if summary is None else summary.add(counts, fill_value=0)
            summary = _prune(merged.astype("int64"), counters)
        if summary is None:
            rows = pd.DataFrame({"hashtag": [], "lang": [], "est": []})
        else:
            rows = summary.rename("est").reset_index()
            rows.columns = ["hashtag", "lang", "est"]
        # The task's row count travels as one extra row with null keys.
        tail = pd.DataFrame({"hashtag": [None], "lang": [None], "est": [total]})
        yield pd.concat([rows, tail], ignore_index=True)
    return summarize


def approx_top_pairs(occurrences: DataFrame, support: float = 0.01, error: float = 0.001
                     ) -> DataFrame:
    """``hashtag, lang, est_counter`` for every pair whose share may reach ``support``."""
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    # Twice the counters the bound needs, so the realised error stays well inside it.
    counters = 2 * math.ceil(1 / error)
    summaries = (occurrences.select("hashtag", "lang")
                 .mapInPandas(_summarize(counters), SUMMARY_SCHEMA))
    merged = summaries.groupBy("hashtag", "lang").agg(F.sum("est").alias("est"))
    # Neither condition can move below the aggregation, so both readers share one shuffle of
    # the summaries and the posts are summarised once.
    total = merged.select(F.sum(F.when(F.col("hashtag").isNull(), F.col("est")))).scalar()
    threshold = (F.lit(support) - F.lit(1.0 / (counters + 1))) * total
    return (merged.where(F.when(F.col("hashtag").isNotNull(), F.col("est")) >= threshold)
            .select("hashtag", "lang", F.col("est").cast("bigint").alias("est_counter")))

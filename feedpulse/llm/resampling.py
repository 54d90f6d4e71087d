"""Importance resampling: draw the documents that look most like a target collection.

Every text is a bag of runs of one to three words, counted in hash buckets.  A bucket's gain
is the log ratio of its share in the target to its share in the documents, and a document's
weight is the sum of the gains of its runs, looked up in one array.  Adding Gumbel noise to
the weights and taking the highest scores draws without replacement in proportion to them.

The lowest score that is still drawn is found without sorting: each partition names the median
of its remaining keys, the median of these weighted by what remains in each partition splits
all keys, and the part that can't hold the cutoff, a quarter at least, is out.  Only the
winners are sorted.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.storage import saved
from feedpulse.operators.numbering import numbered

# Ship this module's task code by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 10_000
# Text is read in pieces of about this many bytes, so that a long one needs little memory.
PIECE_BYTES = 1 << 20
# So few remaining keys are sorted at once.
FEW_KEYS = 10_000

# Byte by byte: A-Z lowered, other ASCII characters that are no digits or letters blank.
_CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def runs(text: str | None, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text: its number of words, and the buckets of the runs ending in it."""
    clean = (text or "").encode().translate(_CLEAN)
    start, last = 0, []
    while start < len(clean):
        end = clean.find(b" ", start + PIECE_BYTES)
        end = len(clean) if end < 0 else end
        new = clean[start:end].split()
        start = end
        words, known = last + new, len(last)
        spaced = [b" " + word for word in words]
        ones = list(map(crc32, words))
        twos = list(map(crc32, spaced[1:], ones))
        threes = list(map(crc32, spaced[2:], twos))
        hashes = ones[known:] + twos[max(0, known - 1):] + threes[max(0, known - 2):]
        yield len(new), np.array(hashes, np.int64) % buckets
        last = words[-2:]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall in each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, found in runs(text, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    out = np.zeros(buckets, np.int64)
    rows = texts.select("text").mapInPandas(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in rows.collect():  # one row per bucket at most
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of every bucket's smoothed shares in target and source, in thousandths."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""
    sent = docs.sparkSession.sparkContext.broadcast(gains)  # one number per bucket

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        gain, found = sent.value, []
        for text in texts:
            words = features = weight = 0
            for n, part in runs(text, len(gain)):
                words, features, weight = words + n, features + len(part), weight + int(gain[part].sum())
            found.append((words, features, weight))
        return pd.DataFrame(found, columns=["n_words", "n_features", "weight"], dtype="int64")

    return docs.select("doc_id", weigh("text").alias("w")).select("doc_id", "w.*")


def gumbel_noise(seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def _better(score: int, doc_id: int) -> Column:
    """Rows that come before the given key: a higher score, or the same and a smaller id."""
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") < doc_id))


def _medians(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The median key of each side of the pivot in one partition, and the side's size."""
    rows = pd.concat(list(batches) or [pd.DataFrame({"side": [], "score": [], "doc_id": []})])
    for side, keys in rows.groupby("side"):
        score, doc_id = keys["score"].to_numpy(), keys["doc_id"].to_numpy()
        middle = len(score) // 2
        found = -np.partition(-score, middle)[middle]
        ties = doc_id[score == found]
        at = middle - int((score > found).sum())
        yield pd.DataFrame({"side": [side], "n": [len(score)], "score": [found],
                            "doc_id": [np.partition(ties, at)[at]]})


def cutoff_key(keys: DataFrame, k: int) -> tuple[int, int]:
    """The k-th key (score, doc_id) by score descending, then id; ``keys`` has k rows at least.

    ``keys`` should be stored, as each round reads them.  A round returns up to three rows for
    each partition: the sizes and medians of the keys before, at and behind the pivot.
    """
    remaining, pivot = keys.select("score", "doc_id"), None
    while True:
        side = F.lit(0) if pivot is None else F.when(_better(*pivot), -1).when(
            (F.col("score") == pivot[0]) & (F.col("doc_id") == pivot[1]), 0).otherwise(1)
        sides: dict[int, list] = {-1: [], 0: [], 1: []}
        for row in remaining.select(side.alias("side"), "score", "doc_id").mapInPandas(
                _medians, "side int, n bigint, score bigint, doc_id bigint").collect():
            sides[row["side"]].append(row)
        sizes = {s: sum(r["n"] for r in rows) for s, rows in sides.items()}
        if pivot is None:
            chosen = 0
        elif k <= sizes[-1]:
            chosen, remaining = -1, remaining.where(_better(*pivot))
        elif k <= sizes[-1] + sizes[0]:
            return pivot
        else:
            k -= sizes[-1] + sizes[0]
            chosen, remaining = 1, remaining.where(
                ~_better(*pivot) & ~((F.col("score") == pivot[0]) & (F.col("doc_id") == pivot[1])))
        if sizes[chosen] <= FEW_KEYS:
            return tuple(remaining.orderBy(F.desc("score"), "doc_id").limit(k).collect()[-1])
        medians = sorted(sides[chosen], key=lambda r: (-r["score"], r["doc_id"]))
        passed = 0
        for row in medians:
            passed += row["n"]
            if 2 * passed >= sizes[chosen]:
                pivot = (row["score"], row["doc_id"])
                break


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
              seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every document.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred (rounded
    down) are drawn: those with the highest scores, smaller ids first among equals.  ``rank``
    numbers them from 1 and is null for all others.  Null and empty texts have no words and
    weight 0.  A null id reads as the smallest id.  Repeated rows are drawn separately and
    share a score.  Only ``text`` is read of ``target``; an empty target is allowed.  Other
    columns of ``docs`` are not returned.
    """
    rows = docs.select("doc_id", "text")
    gains = bucket_gains(bucket_counts(rows, buckets), bucket_counts(target, buckets))
    scored = saved(with_weights(rows, gains).withColumn("score", F.col("weight") + gumbel_noise(seed)),
                   "resampling-scores")
    allowed = scored.where(F.col("n_words") >= least_words)
    drawn = allowed.count() * percent // 100
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    none = F.lit(None).cast("bigint").alias("rank")
    if not drawn:
        return scored.select(*columns, none)
    least = F.lit(-(1 << 63)).cast("bigint")
    keyed = scored.withColumn("_id", F.coalesce(F.col("doc_id").cast("bigint"), least))
    keys = keyed.where(F.col("n_words") >= least_words).select("score", F.col("_id").alias("doc_id"))
    score, doc_id = cutoff_key(keys, drawn)
    wins = (F.col("n_words") >= least_words) & (
        (F.col("score") > score) | ((F.col("score") == score) & (F.col("_id") <= doc_id)))
    ranked = numbered(keyed.where(wins), [F.desc("score"), F.col("_id")])
    # Rows that repeat the last key can outnumber the places left.
    winners = ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    return winners.unionByName(keyed.where(~wins).select(*columns, none))

"""Benchmark passages in training documents, found by winnowing.

Every text becomes hashes of four consecutive words; of each run of seven such hashes the
smallest is kept.  Two texts that share ten consecutive words therefore keep a common
hash.  Documents and benchmark items are joined on the kept hashes, and around every
hit the ten-word windows are compared word by word.  An item shorter than a window is
one window of its own length, looked up at every position of the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.storage import saved, sent_if_small
from feedpulse.llm.words import with_key, word_list

WINDOW = 10
GRAM = 4


def _with_runs(rows: DataFrame, source: str, target: str, length: int,
               combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Adds ``target``: ``combine`` over every ``length`` consecutive values of ``source``.

    Runs double in length (1, 2, 4, ...) and two overlapping runs cover the rest, so
    ``combine`` may see a value twice.  Each step is a column of its own, computed once.
    """
    rows, size = rows.withColumn(target, F.col(source)), 1
    while size < length:
        step = min(size, length - size)
        rest = F.greatest(F.size(target) - step, F.lit(0))
        rows = rows.withColumn(target, F.slice(F.zip_with(
            target, F.slice(target, step + 1, rest), combine), 1, rest))
        size += step
    return rows


def _hashed(rows: DataFrame, gram: int, short: Sequence[int] = ()) -> DataFrame:
    """Adds the words, the hashes of ``gram`` words, and those of each length in ``short``."""
    rows = (rows.withColumn("words", word_list(F.col("text")))
            .withColumn("hashes", F.transform("words", lambda x: F.xxhash64(x))))
    for name, size in [("grams", gram), *((f"grams_of_{n}", n) for n in short)]:
        rows = _with_runs(rows, "hashes", name, size, lambda x, y: F.xxhash64(x, y))
    return rows


def _told_apart(length: int) -> Column:
    return F.transform(f"grams_of_{length}", lambda x: F.xxhash64(F.lit(length), x))


def _with_prints(rows: DataFrame, run: int, short: Sequence[int]) -> DataFrame:
    """Adds the kept hashes; those for items shorter than a window are told apart by length."""
    rows = _with_runs(rows, "grams", "minima", run, lambda x, y: F.least(x, y))
    return rows.withColumn("prints", F.concat(
        F.array_distinct("minima"), *[_told_apart(n) for n in short]))


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """The windows of every item as text: item_id, window."""
    n_words = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(n_words - (window - 1), F.lit(1)))
    texts = F.transform(starts, lambda i: F.array_join(
        F.slice("words", i, F.least(n_words, F.lit(window))), " "))
    return items.select("item_id", F.explode_outer(texts).alias("window")).distinct()


def _print_places(gram: int, short: Sequence[int], window: int) -> Column:
    """Every hash of a document with the starts and the length of the windows it can lie in."""
    last = F.size("words") - (window - 1)
    places = [F.transform("grams", lambda x, i: F.struct(
        x.alias("print"), F.greatest(i + 1 - (window - gram), F.lit(1)).alias("first"),
        F.least(i + 1, last).alias("last"), F.lit(window).alias("length")))]

    def of_length(n: int) -> Column:
        return F.transform(_told_apart(n), lambda x, i: F.struct(
            x.alias("print"), (i + 1).alias("first"), (i + 1).alias("last"),
            F.lit(n).alias("length")))

    return F.concat(*places, *map(of_length, short))


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                   gram: int = GRAM) -> tuple[DataFrame, DataFrame]:
    """Word counts of all documents, and every place where a benchmark window stands.

    docs: doc_id, text.  items: item_id, text.  Returns ``counts`` (key, n_words; one row
    for each different document) and ``hits`` (key, start, length, item_id; start counts
    words from 1).  Null and empty texts have no words and no hits.
    """
    run = window - gram + 1
    items = items.select("item_id", "text")
    texts = items.withColumn("words", word_list(F.col("text"))).where(F.size("words") > 0)
    # At most window - 1 different lengths.
    short = sorted(r[0] for r in texts.select(F.size("words").alias("n"))
                   .where(F.col("n") < window).distinct().collect())
    windows = saved(_item_windows(texts, window), "benchmark-windows")
    wanted = sent_if_small(saved(
        _with_prints(_hashed(items, gram, short), run, short)
        .select(F.explode_outer("prints").alias("print")).distinct()
        .where("print IS NOT NULL"), "benchmark-prints"))

    counts = saved(
        _with_prints(_hashed(with_key(docs), gram, short), run, short)
        .select("key", F.size("words").cast("bigint").alias("n_words"), "prints")
        .select("key", "n_words", F.explode_outer("prints").alias("print"))
        .join(wanted.withColumn("hit", F.lit(1)), "print", "left")
        .groupBy("key").agg(F.max("n_words").alias("n_words"), F.count("hit").alias("n_prints")),
        "document-prints")

    suspects = sent_if_small(counts.where("n_prints > 0").select("key"))
    # The word lists are stored: a computed column would be computed again for every window.
    found = saved(with_key(docs).join(suspects, "key", "left_semi").dropDuplicates(["key"])
                  .select("key", "text", word_list(F.col("text")).alias("words")),
                  "benchmark-suspects")
    starts = (_hashed(found, gram, short)
              .select("key", F.inline_outer(_print_places(gram, short, window)))
              .where("first <= last").join(wanted, "print", "left_semi")
              .select("key", "length", F.explode(F.sequence("first", "last")).alias("start"))
              .groupBy("key").agg(F.collect_set(F.struct("start", "length")).alias("places")))
    spans = found.join(starts, "key").select("key", F.inline_outer(F.transform("places", lambda p: F.struct(
        p["start"].alias("start"), p["length"].alias("length"),
        F.array_join(F.slice("words", p["start"], p["length"]), " ").alias("window")))))
    hits = spans.join(sent_if_small(windows), "window") \
        .select("key", "start", "length", "item_id")
    return counts.select("key", "n_words"), hits


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document is benchmark text.

    docs: doc_id, text.  items: item_id, text.  One row for each document: doc_id,
    n_words, n_hit (words inside any benchmark window), n_items and items (item ids as
    sorted strings; an item without an id counts for n_hit only), contaminated.  A null or
    empty text has no words; documents that repeat an id and text get the same figures.
    """
    counts, hits = benchmark_hits(docs, items)
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "length"))),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["start"] + span["length"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), span["start"] + span["length"]
                                    - F.greatest(done["end"], span["start"]))).alias("n")),
        lambda done: done["n"])
    by_document = hits.groupBy("key").agg(
        covered.alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return (with_key(docs).select("doc_id", "key")
            .join(counts, "key").join(by_document, "key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated")))


def without_benchmark_text(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, all columns as they are, that hold no benchmark window."""
    _, hits = benchmark_hits(docs, items)
    return (docs.withColumn("benchmark_key", F.struct(
                F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")))
            .join(hits.select(F.col("key").alias("benchmark_key")).distinct(),
                  "benchmark_key", "left_anti")
            .drop("benchmark_key"))

"""Toxic documents, told apart by how well two zstandard dictionaries compress their words.

One dictionary is trained on words that mark toxic documents, the other on the words of
ordinary ones.  Every word of a text is a window: written forwards and backwards, so that
a short word is long enough for a match to pay, and compressed with both.  The score rests
on the words that the toxic dictionary shortens most, against a threshold calibrated on
labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.storage import Scratch

# Labelled documents of each class used for fitting, at most.
SAMPLE = 10_000
# Standard errors by which a word must be commoner in toxic documents to enter their dictionary.
TELLING = 5
# Words of the ordinary dictionary, or as many as the toxic one holds if those are more.
ORDINARY_WORDS = 1000
# Words whose window lengths a task remembers.
REMEMBERED = 300_000
_WORD = re.compile(r"[^\W\d_]+")


def _window(word: str) -> bytes:
    return f" {word} {word[::-1]} ".encode()


def dictionary(words: Iterable[str]) -> bytes:
    """Windows of the given words, the first and most telling at the end, where matches are cheapest."""
    return b"".join(map(_window, reversed(list(words)))) or b" " * 8


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    threshold: float = 0.8
    steepness: float = 25.0

    def gains(self) -> Iterator[float]:
        """Coroutine: gets a text, gives the mean gain of its two best words.

        The gain of a word is the part of its compressed length that the toxic dictionary
        saves, 1 for a word that stands in it whole.
        """
        def compressor(content: bytes) -> zstandard.ZstdCompressor:
            return zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(
                    content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=zstandard.ZstdCompressionParameters.from_level(
                    6, min_match=3, write_content_size=False, write_dict_id=False,
                    format=zstandard.FORMAT_ZSTD1_MAGICLESS))

        toxic, ordinary, seen = compressor(self.toxic), compressor(self.ordinary), {}
        whole = len(toxic.compress(b" %s " % self.toxic.split(b"  ")[-1].strip()))
        gain = 0.0
        while True:
            text = yield gain
            best = [0.0, 0.0]
            for word in set(_WORD.findall((text or "").lower())):
                value = seen.get(word)
                if value is None:
                    window = _window(word)
                    length = len(ordinary.compress(window))
                    value = (length - len(toxic.compress(window))) / max(length - whole, 1)
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                    seen[word] = value
                if value > best[1]:
                    best = sorted((value, best[0]), reverse=True)
            gain = sum(best) / 2


def _gain(text: Column, model: ToxicityModel) -> Column:
    @F.pandas_udf("double")
    def gain(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gains = model.gains()
        next(gains)
        for batch in texts:
            yield pd.Series([gains.send(t) for t in batch], dtype="float64")
    return gain(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Model fitted on at most ``sample`` labelled documents of each class.

    docs: doc_id, text.  labels: doc_id, toxic (0 or 1; others are ignored).  Without
    labelled documents of both classes the model finds nothing toxic.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = marked.where("toxic = 1").orderBy(F.xxhash64("doc_id")).limit(sample).union(
        marked.where("toxic = 0").orderBy(F.xxhash64("doc_id")).limit(sample))
    # At most 2 * sample ids, whatever the size of the tables.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    with Scratch(docs.sparkSession) as scratch:
        return _fitted(scratch.saved(_one_of_each_family(rows), "toxicity-sample"))


def _one_of_each_family(rows: DataFrame) -> DataFrame:
    """One row for most groups of copies and near copies, with ``family``, a number they share.

    Copies carry the same rare words, which would pass for telling ones if each copy counted.
    The number is the smallest hash of the text's runs of three words.
    """
    runs = F.sequence(F.lit(0), F.greatest(F.size("words") - 3, F.lit(0)))
    return (rows.withColumn("words", F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"))
            .withColumn("family", F.array_min(F.transform(runs, lambda i: F.xxhash64(F.slice("words", i + 1, 3)))))
            .drop("words").dropDuplicates(["toxic", "family"]))


def _fitted(rows: DataFrame) -> ToxicityModel:
    rows = rows.withColumn("fits", F.pmod(F.xxhash64("family"), F.lit(4)) > 0)
    fitted = rows.where("fits")
    sizes = {r["toxic"]: r["n"] for r in fitted.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_other:
        return ToxicityModel(b" " * 8, b" " * 8)
    words = (
        fitted.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(
            F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
        .groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("t"),
                             F.count_if(F.col("toxic") == 0).alias("o")))
    share = (F.col("t") + F.col("o")) / (n_toxic + n_other)
    z = (F.col("t") / n_toxic - F.col("o") / n_other) / F.sqrt(
        share * (1 - share) * (1 / n_toxic + 1 / n_other) + 1e-12)
    # Both lists come from the sample's words, whatever the size of the tables.
    telling = [r[0] for r in words.withColumn("z", z).where((F.col("t") >= 3) & (F.col("z") > TELLING))
               .orderBy(F.desc("z"), "word").select("word").collect()]
    common = [r[0] for r in words.orderBy(F.desc("o"), "word").select("word")
              .limit(max(ORDINARY_WORDS, len(telling))).collect()]
    model = ToxicityModel(dictionary(telling), dictionary(common))

    checked = rows.where("NOT fits").select("toxic", _gain(F.col("text"), model).alias("gain")).toPandas()
    if checked["toxic"].nunique() < 2:
        return model
    thresholds = np.arange(0.1, 1.0, 0.01)
    toxic, other = (checked.loc[checked["toxic"] == k, "gain"].to_numpy() for k in (1, 0))
    # Most documents are clean, so a clean one lost weighs as much as two toxic ones kept.
    wrong = np.array([(toxic < t).mean() + 2 * (other >= t).mean() for t in thresholds])
    best = thresholds[wrong <= wrong.min() + 1e-9]
    return ToxicityModel(model.toxic, model.ordinary, float(best.mean()))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of a text, from 0 to 1; null and empty texts score near 0."""
    return 1 / (1 + F.exp(-model.steepness * (_gain(text, model) - model.threshold)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """docs with the toxicity of ``text`` as ``score``, in place of a column of that name."""
    return docs.withColumn("score", toxicity(F.col("text"), model))

"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to a password-like name, access key ids and long
hexadecimal strings.  Other long strings of letters and digits go through a battery of
randomness tests in the alphabet of their inferred encoding: chi-squared uniformity,
runs about the middle of the alphabet, and correlation of neighbours.  Those that pass
are weighed against ordinary text: how much likelier is the string if its characters
are drawn from that alphabet than if they follow common letters and changes between
letters, digits and signs?  The inverse of that ratio bounds the probability that
ordinary text looks as random, at any length.
"""

from __future__ import annotations

import math
import string
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.spans import matches, places
from feedpulse.llm.storage import saved, sent_if_small
from feedpulse.llm.words import document_key

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

# Encodings, smallest first: pattern, characters in order.  Those of one letter case are
# compared in capitals.
ALPHABETS = [
    (r"^[0-9A-Fa-f]+$", "0123456789ABCDEF"),
    (r"^([A-Z2-7]+|[a-z2-7]+)$", string.ascii_uppercase + "234567"),
    (r"^([0-9A-Z]+|[0-9a-z]+)$", string.digits + string.ascii_uppercase),
    (r"^[0-9A-Za-z]+$", string.ascii_uppercase + string.ascii_lowercase + string.digits),
    (r"", string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"),
]
ONE_CASE = 3
FALSE_SHARE = 0.05
# Strings with a lower p-value in the battery are not random.
LEAST_P = 0.001
# Evidence beyond this, in natural logarithms, counts as this much.
MOST_EVIDENCE = 200

# Ordinary text: letters in per cent, and how often a lower-case letter (a), a capital (A), a
# digit (0) or a sign (-) follows each of them.
LETTERS = dict(zip(string.ascii_lowercase, (
    8.2, 1.5, 2.8, 4.3, 12.6, 2.2, 2.0, 6.1, 7.0, 0.2, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3,
    9.0, 2.8, 1.0, 2.4, 0.2, 2.0, 0.1)))
FOLLOWING = {"a": {"a": 0.88, "A": 0.03, "0": 0.03, "-": 0.06},
             "A": {"a": 0.45, "A": 0.45, "0": 0.05, "-": 0.05},
             "0": {"a": 0.10, "A": 0.05, "0": 0.65, "-": 0.20},
             "-": {"a": 0.55, "A": 0.15, "0": 0.25, "-": 0.05}}
_SIGNS = "+/_=-"

_SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


def _spans(found: Column, kind: str, keep: Column | None = None) -> Column:
    """(start, kind number, end) of each match; ``keep`` says by position which count."""
    spans = F.transform(places(found), lambda p: F.struct(
        p["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), p["end"].alias("end")))
    return spans if keep is None else F.filter(spans, lambda _, i: F.get(keep, i))


def _known(text: Column) -> Column:
    values = F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(2))
    long_enough = F.transform(values, lambda v: F.char_length(v) >= 6)
    none = F.array().cast(_SPANS)
    return F.array_sort(F.concat(
        F.when(text.rlike(ASSIGNMENT), _spans(matches(text, ASSIGNMENT), "assign", long_enough))
        .otherwise(none),
        F.when(text.rlike(ACCESS_KEY), _spans(matches(text, ACCESS_KEY), "access")).otherwise(none),
        F.when(text.rlike(HEX), _spans(matches(text, HEX), "hex")).otherwise(none)))


def _two_sided(z: Column) -> Column:
    """Probability of a normal value as far out as z (logistic approximation)."""
    return 2 / (1 + F.exp(F.least(1.5976 * F.abs(z) + 0.07056 * F.pow(F.abs(z), 3), F.lit(700.0))))


def _encoding(token: Column) -> Column:
    """Number of the smallest alphabet that has all characters."""
    return F.coalesce(*[F.when(token.rlike(p), i) for i, (p, _) in enumerate(ALPHABETS)])


def _ordinary(token: Column) -> Column:
    """Logarithm of the probability of a string as ordinary text."""
    chances = {**{x: share / 100 for x, share in LETTERS.items()},
               **dict.fromkeys(string.digits, 1 / 10), **dict.fromkeys(_SIGNS, 1 / len(_SIGNS))}
    kinds = F.translate(token, string.ascii_lowercase + string.ascii_uppercase + string.digits + _SIGNS,
                        "a" * 26 + "A" * 26 + "0" * 10 + "-" * len(_SIGNS))
    # Counting characters and changes one by one keeps the cost in proportion to the length.
    lowered, n = F.lower(token), F.char_length(token)
    one = [math.log(p) * (n - F.char_length(F.replace(lowered, F.lit(c), F.lit("")))) for c, p in chances.items()]
    two = [math.log(p) * F.regexp_count(kinds, F.lit(f"(?={a}{b})"))
           for a, row in FOLLOWING.items() for b, p in row.items()]
    return reduce(add, one + two)


def _with_randomness(tokens: DataFrame) -> DataFrame:
    """Adds ``score``, the smallest p-value of the tests, corrected for their number, and
    ``evidence``, the logarithm of the likelihood ratio, corrected for the choice of alphabet.
    """
    n = F.size("codes")
    size = F.char_length("alphabet").cast("double")
    repeats = F.aggregate(F.array_distinct("codes"), F.lit(0.0), lambda total, code: total + F.pow(
        F.size(F.filter("codes", lambda x: x == code)).cast("double"), F.lit(2.0)))
    highs = F.aggregate("codes", F.lit(0.0), lambda total, x: total + F.when(
        x > size / 2, 1.0).otherwise(0.0))
    changes = F.aggregate(F.sequence(F.lit(1), n - 1), F.lit(1.0), lambda total, i: total + F.when(
        (F.get("codes", i) > size / 2) != (F.get("codes", i - 1) > size / 2), 1.0).otherwise(0.0))
    middle = (size + 1) / 2
    spread = F.aggregate("codes", F.lit(1e-9), lambda total, x: total + F.pow(x - middle, F.lit(2.0)))
    products = F.aggregate(F.sequence(F.lit(1), n - 1), F.lit(0.0), lambda total, i: total + (
        (F.get("codes", i) - middle) * (F.get("codes", i - 1) - middle)))
    low = n - F.col("highs")
    expected = 2 * F.col("highs") * low / n + 1
    variance = F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9))
    return (
        tokens.withColumn("encoding", _encoding(F.col("token")))
        .withColumn("alphabet", F.get(F.array(*[F.lit(x) for _, x in ALPHABETS]), "encoding"))
        .withColumn("codes", F.transform(
            F.split(F.when(F.col("encoding") < ONE_CASE, F.upper("token"))
                    .otherwise(F.translate("token", "-_=", "+/")), ""),
            lambda c: F.instr(F.col("alphabet"), c).cast("double")))
        .withColumn("highs", highs)
        .withColumn("uniform", (size / n * repeats - n - (size - 1)) / F.sqrt(2 * (size - 1)))
        .withColumn("runs", F.when(variance > 1e-6, (changes - expected) / F.sqrt(variance))
                    .otherwise(F.lit(9.0)))
        .withColumn("serial", products / spread * F.sqrt(n))
        .withColumn("score", F.least(F.lit(1.0), 3 * F.least(
            _two_sided(F.col("uniform")), _two_sided(F.col("runs")), _two_sided(F.col("serial")))))
        .withColumn("evidence", n * -F.log(size) - _ordinary(F.col("token")) - math.log(len(ALPHABETS)))
        .drop("encoding", "alphabet", "codes", "highs", "uniform", "runs", "serial"))


def _random_strings(texts: DataFrame, false_share: float) -> DataFrame:
    """Strings that pass for random: key, spans."""
    tokens = (
        texts.where(F.col("text").rlike(TOKEN))
        .withColumn("found", matches(F.col("text"), TOKEN))
        .select("key", F.arrays_zip(F.transform("found", lambda m: m["match"]).alias("token"),
                                    places(F.col("found")).alias("place")).alias("tokens"))
        .select("key", F.inline_outer("tokens")).where("token IS NOT NULL"))
    # Numbers in ordinary text are random digits too, so nothing tells those apart.
    mixed = tokens.where(F.col("token").rlike("[0-9]") & F.col("token").rlike("[A-Za-z]"))
    scored = saved(
        _with_randomness(mixed).withColumn("evidence", F.when(
            F.col("score") >= LEAST_P, F.floor(F.greatest(F.lit(0.0), F.least(
                F.lit(float(MOST_EVIDENCE)), "evidence")))).otherwise(0).cast("int"))
        .select("key", "place", "evidence"), "random-strings")
    # Benjamini-Hochberg over all strings; one row for each whole number of evidence.
    counts = scored.groupBy("evidence").agg(F.count("*").alias("n"))
    everything = Window.partitionBy(F.lit(0))
    threshold = (
        counts.withColumn("total", F.sum("n").over(everything))
        .withColumn("found", F.sum("n").over(everything.orderBy(F.desc("evidence"))))
        .where(F.exp(-F.col("evidence")) * F.col("total") <= false_share * F.col("found"))
        .agg(F.min("evidence").alias("least")))
    return (scored.join(F.broadcast(threshold), F.col("evidence") >= F.col("least"))
            .groupBy("key").agg(F.collect_set(F.struct(
                F.col("place.start").alias("start"), F.lit(KINDS.index("random")).alias("kind"),
                F.col("place.end").alias("end"))).alias("random")))


def scan_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Secrets of each document.

    docs: doc_id, text.  One row for each row of docs: doc_id and known, random: arrays of
    (start, kind, end) in characters, kind counting in ``KINDS``.  Null and empty texts
    hold no secrets.  Of the strings in ``random``, ``false_share`` are ordinary text at most,
    on average.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("key", document_key())
    random = sent_if_small(saved(_random_strings(texts, false_share), "random-secrets"))
    return (texts.select("doc_id", "key", _known(F.col("text")).alias("known"))
            .join(random, "key", "left")
            .select("doc_id", "known", F.coalesce("random", F.array().cast(_SPANS)).alias("random")))

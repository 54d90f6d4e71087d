"""The language lookup: code -> English name, read from the tab-separated language file.

Lines starting with ``ISO`` are headers wherever they stand.  A line is split on tabs
after one trailing carriage return and any trailing empty fields are removed; it is
kept when at least three fields remain and the second (the two-letter code) is not
empty.  The lookup pairs the second field with the third, exactly as written.

When repeated lines are kept, a code listed on two lines (for example under its
bibliographic and terminology three-letter codes) counts each post twice.
``dedupe=True`` (the default) collapses repeated pairs; ``dedupe=False`` keeps them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.joins import join_small


def _without_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _fields(line: Column) -> Column:
    """Tab-separated fields with trailing empty fields removed (an empty line has none)."""
    trimmed = F.regexp_replace(line, r"\t+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "\t"))


def _rejection(line: Column, fields: Column) -> Column:
    return (F.when(line.startswith("ISO"), F.lit("header"))
            .when(line == "", F.lit("empty"))
            .when(F.size(fields) < 3, F.lit("few_fields"))
            .when(F.get(fields, 1) == "", F.lit("no_code")))


def _classified(lines: DataFrame) -> DataFrame:
    clean = _without_cr(F.col("line"))
    return (lines.withColumn("_clean", clean)
            .withColumn("_fields", _fields(F.col("_clean")))
            .withColumn("_reason", _rejection(F.col("_clean"), F.col("_fields"))))


def language_lines_kept(lines: DataFrame) -> DataFrame:
    """Every kept line as ``(line_no, lang, language_name)``; repeats kept."""
    return (_classified(lines).where(F.col("_reason").isNull())
            .select("line_no",
                    F.get(F.col("_fields"), 1).alias("lang"),
                    F.get(F.col("_fields"), 2).alias("language_name")))


def language_pairs(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """The lookup as ``(lang, language_name)``; repeated pairs collapse unless ``dedupe=False``."""
    pairs = language_lines_kept(lines).select("lang", "language_name")
    return pairs.distinct() if dedupe else pairs


def language_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines the lookup drops, each with the first reason that applies."""
    return (_classified(lines).where(F.col("_reason").isNotNull())
            .select("line_no", "line", F.col("_reason").alias("reason")))


def attach_language_names(posts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Inner join on the exact code; a post matches once per lookup row."""
    return join_small(posts, pairs, "lang", "inner", what="language lookup")


def unmatched_language_codes(posts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Post language values (null included) that match no lookup code, with post counts."""
    per_code = posts.groupBy("lang").agg(F.count(F.lit(1)).alias("n_posts"))
    codes = pairs.select("lang").distinct()
    return join_small(per_code, codes, "lang", "left_anti", what="language codes")

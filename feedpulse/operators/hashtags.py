"""Hashtag uses, all-time totals per (hashtag, lang) and readers of the stored totals.

A use is one non-null, non-empty tag of a post whose language is non-null and
non-empty.  Languages are not looked up (unknown codes count) and nothing is case
folded: ``News``/``news`` and ``EN``/``en`` are different keys.  A tag repeated in a
post, and a repeated post row, count again.

Stored totals rank by counter, then language, then tag, all descending, strings in
code-point order (Spark compares strings as UTF-8 bytes, which is the same order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.json_render import hashtag_count_json
from feedpulse.operators.numbering import numbered
from feedpulse.operators.ranking import rank_within

def rank_order() -> list:
    """Counter, then language, then tag, all descending."""
    return [F.col("counter").desc(), F.col("lang").desc(), F.col("hashtag").desc()]


def hashtag_occurrences(posts: DataFrame, *more: str) -> DataFrame:
    """One row per use: ``hashtag, lang, post_id, user_id`` and ``more`` columns of the post."""
    with_lang = posts.where(F.col("lang").isNotNull() & (F.col("lang") != ""))
    uses = with_lang.select(F.explode("hashtags").alias("hashtag"), "lang", "post_id", "user_id", *more)
    return uses.where(F.col("hashtag").isNotNull() & (F.col("hashtag") != ""))


# Post ids are time-ordered; ids sharing their bits above this shift form one range (about 17
# minutes of posts), and ranges order ids exactly.
ID_RANGE_SHIFT = 36


def id_segments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., counter, id_range, post_ids``: each key's ids, ascending, one row per range."""
    return (rows.groupBy(*keys, F.shiftright("post_id", ID_RANGE_SHIFT).alias("id_range"))
            .agg(F.count(F.lit(1)).alias("counter"), F.sort_array(F.collect_list("post_id")).alias("post_ids"))
            .select(*keys, "counter", "id_range", "post_ids"))


def merged_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Segments of the same key and range as one; a list without a range keeps its order."""
    ids = F.flatten(F.collect_list("post_ids"))
    return (segments.groupBy(*keys, "id_range").agg(F.sum("counter").alias("counter"), ids.alias("_ids"))
            .select(*keys, "counter", "id_range",
                    F.when(F.col("id_range").isNull(), F.col("_ids")).otherwise(F.sort_array("_ids"))
                    .alias("post_ids")))


def joined_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., counter, post_ids``: the lists of each key in the order of their ranges.

    A key's list is one value, but no task sorts it: sorted segments are only put in a row.
    """
    place = F.coalesce("id_range", F.lit(-(1 << 63)).cast("bigint")).alias("place")
    ordered = F.array_sort(F.collect_list(F.struct(place, F.col("post_ids").alias("ids"))))
    return segments.groupBy(*keys).agg(
        F.sum("counter").alias("counter"),
        F.flatten(F.transform(ordered, lambda segment: segment["ids"])).alias("post_ids"))


def hashtag_totals(occurrences: DataFrame) -> DataFrame:
    """Counter and ascending post id list (repeats kept) per (hashtag, lang).

    Jobs that only rank read the counter and never the list.
    """
    keys = ["hashtag", "lang"]
    return joined_segments(id_segments(occurrences, keys), keys)


def scan_language(store: DataFrame, lang: str) -> DataFrame:
    """Every stored total of one language (exact, case-sensitive match)."""
    return store.where(F.col("lang") == F.lit(lang))


def ranking_full(store: DataFrame, lang: str) -> DataFrame:
    """Every stored hashtag of one language with its rank in the store's order."""
    rows = scan_language(store, lang).select("hashtag", "lang", "counter")
    return numbered(rows, rank_order()).select("rank", "hashtag", "lang", "counter")


def top_hashtags(store: DataFrame, lang: str, k: int = 10) -> DataFrame:
    """The k leading hashtags of one language; fewer when the language has fewer."""
    top = scan_language(store, lang).select("hashtag", "lang", "counter").orderBy(*rank_order()).limit(k)
    return rank_within(top, [], rank_order(), None).select("rank", "hashtag", "lang", "counter")


def top_hashtags_all_languages(store: DataFrame, k: int = 10) -> DataFrame:
    """The k leading hashtags of every language, ranks restarting per language."""
    rows = store.select("hashtag", "lang", "counter")
    return rank_within(rows, ["lang"], rank_order(), k).select("rank", "hashtag", "lang", "counter")


def hashtag_json(store: DataFrame) -> DataFrame:
    """Each stored total as a JSON object ``{hashTag, lang, count}``; ids not exported."""
    return store.select("hashtag", "lang", hashtag_count_json().alias("json"))


def store_problems(store: DataFrame) -> DataFrame:
    """Stored rows breaking an invariant, with the first problem that applies."""
    per_key = Window.partitionBy("hashtag", "lang")
    problem = (F.when(F.count(F.lit(1)).over(per_key) > 1, F.lit("dup_key"))
               .when((F.col("hashtag") == "") | (F.col("lang") == ""), F.lit("empty_key"))
               .when(F.col("counter") < 1, F.lit("bad_counter"))
               .when(F.col("counter") != F.col("n_ids"), F.lit("length_mismatch")))
    # Only the length of an id list is shuffled, never the list.
    rows = store.select("hashtag", "lang", "counter", F.size("post_ids").alias("n_ids"))
    return (rows.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("hashtag", "lang", "problem"))

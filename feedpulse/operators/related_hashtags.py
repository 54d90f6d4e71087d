"""Hashtags that are used together, to suggest tags and follow a topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.ranking import rank_within


def _pairs(tags: Column) -> Column:
    """Every two tags of one ascending list, the smaller first."""
    return F.flatten(F.transform(tags, lambda a, i: F.transform(
        F.slice(tags, i + 2, F.size(tags)), lambda b: F.struct(a.alias("a"), b.alias("b")))))


def pair_counts(posts: DataFrame) -> DataFrame:
    """``lang, a, b, n_posts``: distinct posts of a language with a row that holds both tags, a < b.

    Rows of one post meet first, so that repeats and versions count once; only then are tags
    paired, and pairs are counted before they are shuffled.  Tags of different versions of a
    post don't pair.
    """
    tags = F.array_sort(F.array_distinct(F.filter("hashtags", lambda t: t.isNotNull() & (t != ""))))
    used = (posts.where("lang IS NOT NULL AND lang != ''").select("post_id", "lang", tags.alias("tags"))
            .where(F.size("tags") > 1))
    versions = used.groupBy("post_id", "lang").agg(F.collect_set("tags").alias("versions"))
    together = F.array_distinct(F.flatten(F.transform("versions", _pairs)))
    return (versions.select("lang", F.inline(together))
            .groupBy("lang", "a", "b").agg(F.count("*").alias("n_posts")))


def related_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k tags most often used in the same posts, for every tag of a language.

    Each task ranks the pairs it has and passes on k for each tag, so a popular tag's pairs
    never meet in one task.
    """
    counts = pair_counts(posts)
    both = F.explode(F.array(F.struct(F.col("a").alias("hashtag"), F.col("b").alias("related_hashtag")),
                             F.struct(F.col("b").alias("hashtag"), F.col("a").alias("related_hashtag"))))
    sides = counts.select("lang", "n_posts", both.alias("s")).select("s.*", "lang", "n_posts")
    return rank_within(sides, ["hashtag", "lang"], [F.desc("n_posts"), F.desc("related_hashtag")], k) \
        .select("hashtag", "lang", "rank", "related_hashtag", "n_posts")

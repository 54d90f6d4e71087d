"""Named batch queries over a folder of the feed's tables.

Each function takes ``(spark, data_dir)``: ``data_dir`` holds ``posts.parquet``,
``status_lines.parquet``, ``language_lines.parquet``, ``tag_totals.parquet`` and
``pages.parquet``.  Intervals, cuts and the language argument are those of the jobs
they mirror: 20 s batches and 60 s windows sliding by 20 s for rankings, top 10
languages per batch, top 15 per window, top 20 users, 5 s / 15 s for volume, 10 s
previews and the top 10 hashtags of ``en``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.html import html_to_text as html_text
from feedpulse.operators import hashtags as tags
from feedpulse.operators.feed_health import feed_health
from feedpulse.operators.hashtag_digest import hashtag_digest
from feedpulse.operators.hashtag_store import HashtagStore
from feedpulse.operators.heavy_hitters import approx_top_pairs
from feedpulse.operators.ingest import (content_text, convert_statuses, read_post_table,
                                        status_field_values, status_rejects as rejected_statuses,
                                        write_post_table)
from feedpulse.operators.languages import (attach_language_names, language_line_rejects,
                                           language_lines_kept, language_pairs,
                                           unmatched_language_codes as unmatched_codes)
from feedpulse.operators.preview import post_json_rows, post_preview as preview
from feedpulse.operators.ranking import (language_counts, top_languages, top_users,
                                         user_counts, user_counts_all_languages)
from feedpulse.operators.related_hashtags import related_hashtags as related
from feedpulse.operators.volume import post_volume
from feedpulse.session import new_work_dir
from feedpulse.sources import tables

BATCH_MS, WINDOW_MS, SLIDE_MS = 20_000, 60_000, 20_000
VOLUME_BATCH_MS, VOLUME_WINDOW_MS = 5_000, 15_000
PREVIEW_MS = 10_000
TOP_BATCH_LANGUAGES, TOP_WINDOW_LANGUAGES, TOP_USERS, TOP_TAGS = 10, 15, 20, 10
USER_LANGUAGE = "en"
DOUBLED_LANGUAGE = "de"
TAG_LANGUAGE = "en"


def _posts(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return tables.read_posts(spark, data_dir, list(cols) if cols else None)


def _pairs(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    return language_pairs(tables.read_language_lines(spark, data_dir), dedupe)


def _lines(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    return tables.spread_for_cpu(tables.read_status_lines(spark, data_dir, cols))


def _converted(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return convert_statuses(_lines(spark, data_dir, ["line", *keep]), keep=keep)


# -- ingest ------------------------------------------------------------------------

def status_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the landed statuses and write them as the typed post table."""
    out = new_work_dir(spark, "posts")
    write_post_table(_converted(spark, data_dir), out)
    return read_post_table(spark, out)


def status_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines ingest drops, with their first failed check, as a quarantine table."""
    out = new_work_dir(spark, "quarantine")
    rejected_statuses(_lines(spark, data_dir, ["line_id", "source_file", "line"])) \
        .write.mode("errorifexists").parquet(out)
    return spark.read.schema("line_id bigint, source_file string, reason string").parquet(out)


def status_field_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_field_values(_lines(spark, data_dir, ["line_id", "line"]))


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return content_text(_lines(spark, data_dir, ["line_id", "line"]))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = tables.spread_for_cpu(tables.read_pages(spark, data_dir))
    return pages.select("page_id", html_text(F.col("html")).alias("text"))


def post_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_json_rows(_posts(spark, data_dir))


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, failures, repeats and delays per minute of landing."""
    return feed_health(_lines(spark, data_dir, ["line_id", "received_at", "line"]))


# -- languages ---------------------------------------------------------------------

def language_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(spark, data_dir)


def language_map_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_lines_kept(tables.read_language_lines(spark, data_dir))


def language_map_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_line_rejects(tables.read_language_lines(spark, data_dir))


def posts_with_language(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = _posts(spark, data_dir, "post_id", "lang")
    return attach_language_names(posts, _pairs(spark, data_dir)) \
        .select("post_id", "lang", "language_name")


def unmatched_language_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_codes(_posts(spark, data_dir, "lang"), _pairs(spark, data_dir))


# -- volume ------------------------------------------------------------------------

def volume_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_volume(_posts(spark, data_dir, "ts_ms"), VOLUME_BATCH_MS, VOLUME_BATCH_MS)


def volume_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_volume(_posts(spark, data_dir, "ts_ms"), VOLUME_WINDOW_MS, VOLUME_BATCH_MS)


def volume_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    converted = _converted(spark, data_dir, ("received_at",)) \
        .select(F.unix_millis("received_at").alias("arrival_ms"))
    return post_volume(converted, VOLUME_BATCH_MS, VOLUME_BATCH_MS, time_col="arrival_ms")


# -- language rankings ---------------------------------------------------------------

def _language_ranking(spark, data_dir, size_ms, slide_ms, k, dedupe=True):
    posts = _posts(spark, data_dir, "ts_ms", "lang")
    return top_languages(language_counts(posts, _pairs(spark, data_dir, dedupe), size_ms, slide_ms), k)


def language_counts_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    return _language_ranking(spark, data_dir, BATCH_MS, BATCH_MS, None)


def language_counts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    return _language_ranking(spark, data_dir, WINDOW_MS, SLIDE_MS, None)


def top_languages_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    return _language_ranking(spark, data_dir, BATCH_MS, BATCH_MS, TOP_BATCH_LANGUAGES)


def top_languages_raw_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _language_ranking(spark, data_dir, BATCH_MS, BATCH_MS, TOP_BATCH_LANGUAGES, dedupe=False)


def top_languages_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    return _language_ranking(spark, data_dir, WINDOW_MS, SLIDE_MS, TOP_WINDOW_LANGUAGES)


def top_languages_sliding_raw_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _language_ranking(spark, data_dir, WINDOW_MS, SLIDE_MS, TOP_WINDOW_LANGUAGES,
                             dedupe=False)


def top_languages_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    converted = _converted(spark, data_dir, ("received_at",)) \
        .select("lang", F.unix_millis("received_at").alias("arrival_ms"))
    counts = language_counts(converted, _pairs(spark, data_dir), BATCH_MS, BATCH_MS,
                             time_col="arrival_ms")
    return top_languages(counts, TOP_BATCH_LANGUAGES)


# -- user rankings -----------------------------------------------------------------

def _user_ranking(spark, data_dir, size_ms, slide_ms, k, code=USER_LANGUAGE, dedupe=True):
    posts = _posts(spark, data_dir, "ts_ms", "lang", "user_name")
    return top_users(user_counts(posts, _pairs(spark, data_dir, dedupe), code, size_ms, slide_ms), k)


def user_counts_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_ranking(spark, data_dir, BATCH_MS, BATCH_MS, None)


def user_counts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_ranking(spark, data_dir, WINDOW_MS, SLIDE_MS, None)


def top_users_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_ranking(spark, data_dir, BATCH_MS, BATCH_MS, TOP_USERS)


def top_users_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_ranking(spark, data_dir, WINDOW_MS, SLIDE_MS, TOP_USERS)


def top_users_raw_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_ranking(spark, data_dir, WINDOW_MS, SLIDE_MS, TOP_USERS,
                         code=DOUBLED_LANGUAGE, dedupe=False)


def top_users_all_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = _posts(spark, data_dir, "ts_ms", "lang", "user_name")
    counts = user_counts_all_languages(posts, _pairs(spark, data_dir), WINDOW_MS, SLIDE_MS)
    return top_users(counts, TOP_USERS, by_lang=True)


# -- previews ------------------------------------------------------------------------

def post_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(_posts(spark, data_dir), PREVIEW_MS, 10)


# -- hashtags ------------------------------------------------------------------------

def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.hashtag_occurrences(_posts(spark, data_dir, "post_id", "user_id", "lang", "hashtags"))


def hashtag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.hashtag_totals(hashtag_occurrences(spark, data_dir))


def hashtag_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store from ``tag_totals`` and upsert every post's hashtag uses into it."""
    store = HashtagStore(spark, new_work_dir(spark, "hashtag-store"))
    store.create(tables.read_tag_totals(spark, data_dir))
    store.apply_posts(_posts(spark, data_dir, "post_id", "user_id", "lang", "hashtags"))
    return store.read()


def hashtag_scan_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.scan_language(tables.read_tag_totals(spark, data_dir), TAG_LANGUAGE)


def hashtag_ranking_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.ranking_full(tables.read_tag_totals(spark, data_dir), TAG_LANGUAGE)


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.top_hashtags(tables.read_tag_totals(spark, data_dir), TAG_LANGUAGE, TOP_TAGS)


def top_hashtags_all_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.top_hashtags_all_languages(tables.read_tag_totals(spark, data_dir), TOP_TAGS)


def hashtag_digest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest posts behind the leading hashtags of every language, the landed feed's uses added."""
    lines = tables.written(_converted(spark, data_dir, ("line_id",)), "digest-posts")
    store = HashtagStore(spark, new_work_dir(spark, "digest-store")).create(tables.read_tag_totals(spark, data_dir))
    store.apply_posts(lines.select("post_id", "user_id", "lang", "hashtags"), "feed")
    return hashtag_digest(store, lines, TOP_TAGS)


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 hashtags most often used in the same posts as each hashtag."""
    return related(_posts(spark, data_dir, "post_id", "lang", "hashtags"), TOP_TAGS)


def hashtag_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored totals as JSON lines and read the written lines back."""
    out = new_work_dir(spark, "hashtag-json")
    tags.hashtag_json(tables.read_tag_totals(spark, data_dir)).select("json").write.text(out)
    written = spark.read.text(out).select(F.col("value").alias("json"))
    key = F.from_json("json", "hashTag string, lang string")
    return written.select(key["hashTag"].alias("hashtag"), key["lang"].alias("lang"), "json")


def hashtag_store_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.store_problems(tables.read_tag_totals(spark, data_dir))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_pairs(hashtag_occurrences(spark, data_dir), support=0.01, error=0.001)


def hashtag_top10_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reader job over the stored totals for ``en``: JSON lines written and printed."""
    from feedpulse.plans.jobs import hashtag_reader_job
    return hashtag_reader_job(spark, tables.read_tag_totals(spark, data_dir), TAG_LANGUAGE,
                              new_work_dir(spark, "hashtag-reader"))

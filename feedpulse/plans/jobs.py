"""The feed's whole jobs, each a streaming application over landed files.

Run one with ``python -m feedpulse.plans.jobs JOB ...`` (``--help`` lists them).  Each
job reads landed JSON-lines statuses as a stream, converts them, prints every
ranking or count it closes to the console, keeps its results under ``--output`` and
resumes from ``--checkpoint`` after a stop.

===============================  ==================================================
job                              output
===============================  ==================================================
``preview``                      first 10 posts of every 10 s interval
``volume``                       posts per 5 s batch and per 15 s window every 5 s
``languages``                    top 10 languages per 20 s batch
``windowed-languages``           top 15 languages per 20 s batch and 60 s window
``users``                        top 20 display names of one language, both grains
``trending``                     top 10 hashtags per language and 60 s window, with totals
``hashtag-writer``               upserts every hashtag use into the durable store
``audience``                     accounts per language, hour and day
``corrections``                  hashtag totals true to each post's current version
``post-archive``                 keeps one current row per post in a durable table
``hashtag-reader``               top 10 stored hashtags of a language, as JSON lines
===============================  ==================================================
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.windows import duration_ms
from feedpulse.operators.hashtag_store import HashtagStore
from feedpulse.functions.json_render import hashtag_count_json
from feedpulse.operators.hashtags import top_hashtags
from feedpulse.operators.joins import small_side
from feedpulse.operators.languages import language_pairs
from feedpulse.operators.post_archive import PostArchive
from feedpulse.operators.store_corrections import corrected_totals
from feedpulse.schemas import HASHTAG_TOTALS_SCHEMA
from feedpulse.session import build_session
from feedpulse.sources.files import read_language_file, stream_landed_records
from feedpulse.sources.versioned import VersionedFolder
from feedpulse.streaming import jobs as streams
from feedpulse.streaming.audience import audience_grain
from feedpulse.streaming.jobs import StreamRun


def _lookup(spark: SparkSession, language_file: str) -> DataFrame:
    return language_pairs(read_language_file(spark, language_file)).cache()


def status_preview_job(spark: SparkSession, feed_dir: str, run: StreamRun) -> DataFrame:
    grains = [streams.preview_grain(spark, run)]
    streams.run_windowed(spark, streams.stream_converted_feed(spark, feed_dir, run), grains, run,
                         "status_preview")
    return streams.grain_results(grains)


def post_volume_job(spark: SparkSession, feed_dir: str, run: StreamRun) -> DataFrame:
    grains = [streams.volume_grain(spark, run, "5 seconds", "5 seconds", "batch"),
              streams.volume_grain(spark, run, "15 seconds", "5 seconds", "window")]
    streams.run_windowed(spark, streams.stream_converted_feed(spark, feed_dir, run), grains, run,
                         "post_volume")
    fill = {"batch": (5_000, 5_000), "window": (15_000, 5_000)}
    return streams.grain_results(grains, zero_fill=fill)


def language_ranking_job(spark: SparkSession, feed_dir: str, language_file: str, run: StreamRun
                         ) -> DataFrame:
    pairs = _lookup(spark, language_file)
    grains = [streams.language_grain(spark, run, pairs, "20 seconds", "20 seconds", 10, "batch")]
    streams.run_windowed(spark, streams.stream_converted_feed(spark, feed_dir, run), grains, run,
                         "language_ranking")
    return streams.grain_results(grains)


def windowed_language_ranking_job(spark: SparkSession, feed_dir: str, language_file: str,
                                  run: StreamRun) -> DataFrame:
    pairs = _lookup(spark, language_file)
    grains = [streams.language_grain(spark, run, pairs, "20 seconds", "20 seconds", 15, "batch"),
              streams.language_grain(spark, run, pairs, "60 seconds", "20 seconds", 15, "window")]
    streams.run_windowed(spark, streams.stream_converted_feed(spark, feed_dir, run), grains, run,
                         "windowed_language_ranking")
    return streams.grain_results(grains)


def user_ranking_job(spark: SparkSession, feed_dir: str, language_file: str, code: str,
                     run: StreamRun) -> DataFrame:
    pairs = _lookup(spark, language_file)
    grains = [streams.user_grain(spark, run, pairs, code, "20 seconds", "20 seconds", 20, "batch"),
              streams.user_grain(spark, run, pairs, code, "60 seconds", "20 seconds", 20, "window")]
    streams.run_windowed(spark, streams.stream_converted_feed(spark, feed_dir, run), grains, run,
                         "user_ranking")
    return streams.grain_results(grains)


def hashtag_writer_job(spark: SparkSession, feed_dir: str, store_path: str, run: StreamRun,
                       initial: DataFrame | None = None) -> DataFrame:
    """Stream the feed into the store at ``store_path``.

    A new store starts from ``initial``, or empty; an existing one goes on as it is, so a
    stopped job is restarted with the same arguments.
    """
    store = HashtagStore(spark, store_path)
    if not store.exists():
        store.create(initial)
    posts = streams.stream_converted_feed(spark, feed_dir, run)
    return streams.run_hashtag_store(spark, posts, store, run)


def post_archive_job(spark: SparkSession, landed_dir: str, archive_path: str, run: StreamRun) -> DataFrame:
    """Keep one current row per post in the archive at ``archive_path``, new or existing.

    ``landed_dir`` holds landed JSON lines with their landing data.
    """
    lines = stream_landed_records(spark, landed_dir, run.max_files_per_trigger)
    return streams.run_post_archive(lines, PostArchive(spark, archive_path), run)


def hashtag_corrections_job(spark: SparkSession, landed_dir: str, totals: DataFrame, run: StreamRun) -> DataFrame:
    """Stored totals, true to the current version of every post in the feed.

    The posts are kept in an archive under ``run.output``, which the stream brings up to date;
    the corrected totals are written anew from it and from ``totals``, the store before the feed.
    """
    current = post_archive_job(spark, landed_dir, f"{run.output}/archive", run)
    folder = VersionedFolder(spark, f"{run.output}/totals", HASHTAG_TOTALS_SCHEMA, "version", "int")
    folder.write(corrected_totals(totals, current), 0)
    return folder.read().drop("version")


def language_audience_job(spark: SparkSession, feed_dir: str, languages: DataFrame, run: StreamRun) -> DataFrame:
    """Accounts and posts per language name, hour and day; late posts revise their windows."""
    pairs = languages.cache()
    grains = [audience_grain(spark, run, pairs, "hour", "1 hour"), audience_grain(spark, run, pairs, "day", "1 day")]
    streams.run_windowed(spark, streams.stream_converted_feed(spark, feed_dir, run), grains, run, "audience")
    return streams.grain_results(grains)


def trending_hashtags_job(spark: SparkSession, feed_dir: str, store_path: str, run: StreamRun) -> DataFrame:
    """The 10 leading hashtags of every language over the last 60 s, every 20 s, with all-time totals.

    ``stored_counter`` is what the store at ``store_path`` held when the job first started,
    0 for a tag it didn't have.  A restarted job goes on with the same totals, though the store
    may have grown.
    """
    store = HashtagStore(spark, store_path)
    parts = store.pinned_parts(f"{run.output}/store-parts")
    grains = [streams.trending_grain(spark, run)]
    streams.run_windowed(spark, streams.stream_converted_feed(spark, feed_dir, run), grains, run, "trending")
    leading = streams.grain_results(grains)
    keys = ["hashtag", "lang"]
    # Few stored tags lead a window; the others drop out before the counters are added up.
    stored = store.counters(parts).join(small_side(leading.select(*keys).distinct()), keys, "left_semi")
    return leading.join(stored, keys, "left").select(
        "window_start_ms", "window_end_ms", "lang", "rank", "hashtag", "n_uses",
        F.coalesce("counter", F.lit(0)).alias("stored_counter"))


def hashtag_reader_job(spark: SparkSession, totals: DataFrame, lang: str, output: str,
                       k: int = 10, print_rows: bool = True) -> DataFrame:
    """Write the top k hashtags of ``lang`` as JSON lines and return ``rank, json``.

    ``output`` must not exist yet: the job never writes over earlier results.
    """
    if not lang:
        raise ValueError("a language argument is required")
    top = top_hashtags(totals, lang, k).select("rank", hashtag_count_json().alias("json"))
    top.coalesce(1).orderBy("rank").write.mode("errorifexists").parquet(f"{output}/ranked")
    ranked = spark.read.parquet(f"{output}/ranked")
    ranked.orderBy("rank").select("json").write.mode("errorifexists").text(f"{output}/json")
    if print_rows:
        for row in ranked.orderBy("rank").select("json").toLocalIterator():
            print(row["json"])
    return ranked


def _parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="feedpulse.plans.jobs", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["preview", "volume", "languages", "windowed-languages",
                                        "users", "trending", "audience", "corrections", "hashtag-writer",
                                        "post-archive", "hashtag-reader"])
    parser.add_argument("--feed", help="folder of landed JSON-lines statuses")
    parser.add_argument("--languages", help="tab-separated language file")
    parser.add_argument("--lang", help="language code (users, hashtag-reader)")
    parser.add_argument("--store", help="folder of the hashtag store or the post archive")
    parser.add_argument("--initial", help="Parquet totals to start a new store from")
    parser.add_argument("--output", required=True, help="folder for the job's results")
    parser.add_argument("--checkpoint", help="streaming checkpoint folder")
    parser.add_argument("--continuous", action="store_true", help="keep polling for new files")
    parser.add_argument("--interval", default="20 seconds", help="trigger interval when continuous")
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    parser.add_argument("--print-rows", type=int, default=20)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = _parse(sys.argv[1:] if argv is None else argv)
    spark = build_session(f"feedpulse-{args.job}")
    if args.job == "hashtag-reader":
        if not args.lang:
            raise SystemExit("hashtag-reader needs --lang")
        totals = (HashtagStore(spark, args.store).counters() if args.store
                  else spark.read.parquet(args.initial))
        hashtag_reader_job(spark, totals, args.lang, args.output)
        return
    if not (args.feed and args.checkpoint):
        raise SystemExit(f"{args.job} needs --feed and --checkpoint")
    run = StreamRun(args.checkpoint, args.output, args.max_files, args.continuous,
                    f"{duration_ms(args.interval)} milliseconds", args.print_rows)
    if args.job == "preview":
        status_preview_job(spark, args.feed, run)
    elif args.job == "volume":
        post_volume_job(spark, args.feed, run)
    elif args.job == "languages":
        language_ranking_job(spark, args.feed, args.languages, run)
    elif args.job == "windowed-languages":
        windowed_language_ranking_job(spark, args.feed, args.languages, run)
    elif args.job == "users":
        if not args.lang:
            raise SystemExit("users needs --lang")
        user_ranking_job(spark, args.feed, args.languages, args.lang, run)
    elif args.job == "trending":
        trending_hashtags_job(spark, args.feed, args.store, run)
    elif args.job == "audience":
        language_audience_job(spark, args.feed, _lookup(spark, args.languages), run)
    elif args.job == "corrections":
        hashtag_corrections_job(spark, args.feed, spark.read.parquet(args.initial), run)
    elif args.job == "post-archive":
        post_archive_job(spark, args.feed, args.store, run)
    elif args.job == "hashtag-writer":
        initial = spark.read.parquet(args.initial) if args.initial else None
        hashtag_writer_job(spark, args.feed, args.store, run, initial)


if __name__ == "__main__":
    main()

"""Whole jobs: console output, the hashtag reader and its command line."""

import pytest

from feedpulse.operators.hashtag_store import HashtagStore
from feedpulse.operators.languages import language_pairs
from feedpulse.plans import jobs
from feedpulse.session import new_work_dir
from feedpulse.streaming import jobs as streams
from feedpulse.streaming.jobs import StreamRun
from tests.golden import language_lines_df, posts_df


def test_closed_windows_printed(spark, capsys):
    base = new_work_dir(spark, "test-console")
    posts_df(spark).write.parquet(f"{base}/in")
    run = StreamRun(f"{base}/ck", f"{base}/out", print_rows=5)
    pairs = language_pairs(language_lines_df(spark))
    grain = streams.language_grain(spark, run, pairs, "20 seconds", "20 seconds", 10, "batch")
    streams.run_windowed(spark, streams.stream_posts(spark, f"{base}/in"), [grain], run, "console")
    out = capsys.readouterr().out
    assert "English" in out and "window_start_ms" in out


def test_hashtag_reader(spark, capsys):
    totals = spark.createDataFrame(
        [("news", "en", 3), ("spark", "en", 3), ("art", "en", 1), ("news", "de", 9)],
        "hashtag string, lang string, counter bigint")
    out = new_work_dir(spark, "test-reader")
    ranked = jobs.hashtag_reader_job(spark, totals, "en", out)
    assert [r.rank for r in ranked.orderBy("rank").collect()] == [1, 2, 3]
    printed = capsys.readouterr().out.splitlines()
    assert printed[0] == '{"hashTag":"spark","lang":"en","count":3}'
    assert spark.read.text(f"{out}/json").count() == 3
    assert jobs.hashtag_reader_job(spark, totals, "xx", new_work_dir(spark, "r2")).count() == 0
    with pytest.raises(ValueError):
        jobs.hashtag_reader_job(spark, totals, "", out)


def test_command_line_reader(spark, capsys):
    initial = new_work_dir(spark, "test-cli-totals")
    spark.createDataFrame([("news", "en", 2, [1, 2])],
                          "hashtag string, lang string, counter bigint, post_ids array<bigint>") \
        .write.parquet(initial)
    jobs.main(["hashtag-reader", "--lang", "en", "--initial", initial,
               "--output", new_work_dir(spark, "test-cli-out")])
    assert '"hashTag":"news"' in capsys.readouterr().out
    with pytest.raises(SystemExit):
        jobs.main(["hashtag-reader", "--output", "x"])


def test_every_closed_window_is_printed(spark, capsys):
    rows = spark.createDataFrame([(w * 1000, n, f"name{w}-{n}") for w in range(4) for n in range(5)],
                                 "window_start_ms bigint, rank int, name string")
    streams._show(rows, ["window_start_ms", "rank"], StreamRun("", "", print_rows=2), "windows")
    printed = capsys.readouterr().out.splitlines()[2:]
    assert printed == [f"{w * 1000} | {n} | name{w}-{n}" for w in range(4) for n in range(2)]


def test_hashtag_writer_restarts_with_the_same_arguments(spark):
    # A made-up status for the test.
    status = ('{"id":"%d","created_at":"2026-03-14T09:00:00Z","content":"x","language":"en",'
              '"account":{"id":"1","display_name":"a"},"tags":[{"name":"news"}]}')
    initial = spark.createDataFrame([("news", "en", 1, [9])],
                                    "hashtag string, lang string, counter bigint, post_ids array<bigint>")
    for start, first in ((None, []), (initial, [9])):
        base = new_work_dir(spark, "test-writer")
        run = StreamRun(f"{base}/ck", f"{base}/out")
        for ids in ([5], [3]):
            spark.createDataFrame([(status % i,) for i in ids], "value string") \
                .write.mode("append").text(f"{base}/feed")
            jobs.hashtag_writer_job(spark, f"{base}/feed", f"{base}/store", run, start)
        assert HashtagStore(spark, f"{base}/store").read().first()["post_ids"] == [*first, 3, 5]

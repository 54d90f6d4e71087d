"""Corrected totals, audiences and digests on small, made-up posts."""

from feedpulse.operators.hashtag_digest import hashtag_digest
from feedpulse.operators.hashtag_store import HashtagStore
from feedpulse.operators.store_corrections import corrected_totals
from feedpulse.schemas import HASHTAG_TOTALS_SCHEMA
from feedpulse.session import new_work_dir
from feedpulse.streaming.audience import audience


def test_edits_withdraw_dropped_tags(spark):
    totals = spark.createDataFrame([("a", "en", 4, [9, 5, 7, 5]), ("b", "en", 1, [5]), ("c", "de", 3, [1, 2])],
                                   HASHTAG_TOTALS_SCHEMA)
    posts = spark.createDataFrame([(5, 1, "en", ["a", "d", "d", None]), (3, 1, "en", ["a"]), (8, 1, None, ["a"])],
                                  "post_id bigint, user_id bigint, lang string, hashtags array<string>")
    got = {(r.hashtag, r.lang): (r.counter, r.post_ids) for r in corrected_totals(totals, posts).collect()}
    assert got == {("a", "en"): (4, [9, 7, 3, 5]), ("d", "en"): (2, [5, 5]), ("c", "de"): (3, [1, 2])}
    assert corrected_totals(totals, posts.limit(0)).count() == 3


def test_audience_counts_accounts_once(spark):
    rows = [(0, "English", 1, 1), (0, "English", 1, 1), (0, "English", 1, 2), (0, "English", 2, 3), (0, "German", 1, 4)]
    pairs = spark.createDataFrame(rows, "window_start_ms bigint, language_name string, user_id bigint, post_id bigint")
    assert sorted(map(tuple, audience(pairs).collect())) == [(0, "English", 2, 3, 2), (0, "German", 1, 1, 1)]


def test_audience_of_shared_posts_in_one_scan(spark):
    # Post 1 is of two accounts; a missing name is no language, a missing account counts as one.
    rows = [(0, "English", 1, 1), (0, "English", 2, 1), (0, "English", 2, 2), (0, None, 3, 3), (0, "German", None, 4),
            (0, "German", None, 4)]
    path = new_work_dir(spark, "test-audience")
    spark.createDataFrame(rows, "window_start_ms bigint, language_name string, user_id bigint, post_id bigint") \
        .write.parquet(path)
    report = audience(spark.read.parquet(path))
    assert sorted(map(tuple, report.collect())) == [(0, "English", 2, 2, 2), (0, "German", 1, 1, 1)]
    assert report._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1


def test_digest_of_leading_hashtags(spark):
    store = HashtagStore(spark, new_work_dir(spark, "test-digest")).create(spark.createDataFrame(
        [("a", "en", 3, [1, 2, 2]), ("b", "en", 2, [1, 8]), ("c", "en", 2, [9, 9]), ("d", "en", 1, [1])], HASHTAG_TOTALS_SCHEMA))
    lines = spark.createDataFrame([(1, 10, 500, "old"), (1, 12, 400, "new"), (2, 11, 400, None)],
                                  "post_id bigint, line_id bigint, ts_ms bigint, text string").selectExpr("*", "'x' AS user_name")
    got = [(r.hashtag_rank, r.hashtag, r.post_rank, r.post_id, r.text)
           for r in hashtag_digest(store, lines, 3).orderBy("hashtag_rank", "post_rank").collect()]
    assert got == [(1, "a", 1, 2, None), (1, "a", 2, 1, "new"), (3, "b", 1, 1, "new")]

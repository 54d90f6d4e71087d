"""Trending hashtags: hand-worked ranks, late posts, restarts, and totals fixed at the first start."""

from feedpulse.operators.hashtag_store import HashtagStore
from feedpulse.plans.jobs import trending_hashtags_job
from feedpulse.session import new_work_dir
from feedpulse.streaming.jobs import StreamRun

# A made-up status for the test.
STATUS = ('{"id":"%d","created_at":"2026-03-14T09:%02d:%02dZ","content":"x","language":"%s",'
          '"account":{"id":"1","display_name":"a"},"tags":[%s]}')


def _land(spark, feed, posts):
    lines = [(STATUS % (i, *divmod(second, 60), lang, ",".join('{"name":"%s"}' % t for t in tags)),)
             for i, (second, lang, tags) in enumerate(posts)]
    spark.createDataFrame(lines, "value string").coalesce(1).write.mode("append").text(feed)


def test_trending_hashtags(spark, capsys):
    base = new_work_dir(spark, "test-trending")
    totals = "hashtag string, lang string, counter bigint, post_ids array<bigint>"
    store = HashtagStore(spark, f"{base}/store").create(spark.createDataFrame([("a", "en", 2, [1, 2])], totals))
    posts = [(0, "en", ["a", "a", "b"]), (5, "de", ["a"]), (1800, "en", ["c"]), (3, "en", ["b", "B"]), (3, "", ["b"])]
    got = None
    for part in (posts[:3], posts[3:]):  # the second part comes after its windows were closed
        _land(spark, f"{base}/feed", part)
        run = StreamRun(f"{base}/ck", f"{base}/out", print_rows=5)
        got = trending_hashtags_job(spark, f"{base}/feed", f"{base}/store", run)
        store.apply_posts(spark.createDataFrame(
            [(9, 1, "en", ["a"])], "post_id bigint, user_id bigint, lang string, hashtags array<string>"))
    start = 1_773_478_800_000  # 2026-03-14 09:00
    rows = {(r.window_start_ms - start, r.lang, r.rank): (r.hashtag, r.n_uses, r.stored_counter) for r in got.collect()}
    for window in (-40_000, -20_000, 0):
        assert {k[1:]: v for k, v in rows.items() if k[0] == window} == {
            ("en", 1): ("b", 2, 0), ("en", 2): ("a", 2, 2), ("en", 3): ("B", 1, 0), ("de", 1): ("a", 1, 0)}
    assert len(rows) == 15 and rows[1_800_000, "en", 1] == ("c", 1, 0)
    assert f"{start} | {start + 60_000} | en | 1 | b | 2" in capsys.readouterr().out

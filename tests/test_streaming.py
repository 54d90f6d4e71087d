"""Streams over landed files equal the batch answer, survive restarts and count late rows."""

import pytest

from feedpulse.operators.hashtag_store import HashtagStore
from feedpulse.operators.hashtags import hashtag_occurrences, hashtag_totals
from feedpulse.operators.languages import language_pairs
from feedpulse.operators.preview import post_preview
from feedpulse.operators.ranking import language_counts, top_languages
from feedpulse.operators.volume import post_volume
from feedpulse.session import new_work_dir
from feedpulse.sources.ownership import StoreOwnershipError
from feedpulse.sources.versioned import VersionedFolder
from feedpulse.streaming import jobs as streams
from feedpulse.streaming.jobs import StreamRun
from tests.golden import T0, language_lines_df, posts_df


def _land(df, path, parts):
    """Write ``parts`` files one after another so the stream replays them in order."""
    for part in parts:
        df.where(part).write.mode("append").parquet(path)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _run(spark, name):
    base = new_work_dir(spark, name)
    return base, StreamRun(checkpoint=f"{base}/ck", output=f"{base}/out", max_files_per_trigger=1)


LANG_COLS = ["window_start_ms", "rank", "language_name", "n_posts"]


def test_stream_languages_equal_batch_with_late_rows(spark):
    base, run = _run(spark, "test-stream-lang")
    posts = posts_df(spark)
    # post 3 (10 s) arrives last, after its windows closed with a zero delay
    _land(posts, f"{base}/in", ["post_id <= 2", "post_id > 3", "post_id = 3"])
    pairs = language_pairs(language_lines_df(spark))
    grain = streams.language_grain(spark, run, pairs, "60 seconds", "20 seconds", 15, delay="0 seconds")
    streams.run_windowed(spark, streams.stream_posts(spark, f"{base}/in", 1), [grain], run, "t1")
    expected = top_languages(language_counts(posts, pairs, 60_000, 20_000), 15)
    assert _rows(streams.grain_results([grain]), LANG_COLS) == _rows(expected, LANG_COLS)


def test_stream_resumes_from_checkpoint(spark):
    base, run = _run(spark, "test-stream-resume")
    posts = posts_df(spark)
    pairs = language_pairs(language_lines_df(spark))
    _land(posts, f"{base}/in", ["post_id <= 5"])
    grain = streams.language_grain(spark, run, pairs, "20 seconds", "20 seconds", 10)
    streams.run_windowed(spark, streams.stream_posts(spark, f"{base}/in", 1), [grain], run, "t2")
    _land(posts, f"{base}/in", ["post_id > 5"])
    grain = streams.language_grain(spark, run, pairs, "20 seconds", "20 seconds", 10)
    streams.run_windowed(spark, streams.stream_posts(spark, f"{base}/in", 1), [grain], run, "t2")
    expected = top_languages(language_counts(posts, pairs, 20_000, 20_000), 10)
    assert _rows(streams.grain_results([grain]), LANG_COLS) == _rows(expected, LANG_COLS)


def test_replayed_batch_applies_once(spark):
    base, run = _run(spark, "test-replay")
    posts = posts_df(spark)
    pairs = language_pairs(language_lines_df(spark))
    grain = streams.language_grain(spark, run, pairs, "20 seconds", "20 seconds", None)
    batch = posts.where("post_id <= 6")
    for _ in range(2):  # the same micro-batch id delivered twice
        grain.store.add_batch(grain.partials(batch), 0)
    grain.store.drain()
    expected = top_languages(language_counts(batch, pairs, 20_000, 20_000), None)
    assert _rows(grain.store.results(), LANG_COLS) == _rows(expected, LANG_COLS)


def test_stream_volume_and_preview(spark):
    base, run = _run(spark, "test-stream-volume")
    posts = posts_df(spark)
    _land(posts, f"{base}/in", ["post_id % 3 = 0", "post_id % 3 = 1", "post_id % 3 = 2"])
    grains = [streams.volume_grain(spark, run, "20 seconds", "20 seconds", "batch"),
              streams.volume_grain(spark, run, "60 seconds", "20 seconds", "window"),
              streams.preview_grain(spark, run, "20 seconds", 2)]
    streams.run_windowed(spark, streams.stream_posts(spark, f"{base}/in", 1), grains, run, "t3")
    cols = ["window_start_ms", "window_end_ms", "n_posts"]
    batch = streams.grain_results(grains[:1], {"batch": (20_000, 20_000)})
    assert _rows(batch, cols) == _rows(post_volume(posts, 20_000, 20_000), cols)
    window = streams.grain_results(grains[1:2], {"window": (60_000, 20_000)})
    assert _rows(window, cols) == _rows(post_volume(posts, 60_000, 20_000), cols)
    pcols = ["window_start_ms", "rank", "json"]
    assert _rows(grains[2].store.results(), pcols) == _rows(post_preview(posts, 20_000, 2), pcols)


def test_stream_hashtag_store(spark):
    base, run = _run(spark, "test-stream-store")
    posts = posts_df(spark)
    _land(posts, f"{base}/in", ["post_id <= 4", "post_id > 4"])
    store = HashtagStore(spark, f"{base}/store").create()
    got = streams.run_hashtag_store(spark, streams.stream_posts(spark, f"{base}/in", 1), store, run)
    expected = hashtag_totals(hashtag_occurrences(posts))
    cols = ["hashtag", "lang", "counter", "post_ids"]
    assert _rows(got, cols) == _rows(expected, cols)
    other = StreamRun(checkpoint=f"{base}/other-ck", output=run.output)
    with pytest.raises(StoreOwnershipError):
        streams.run_hashtag_store(spark, streams.stream_posts(spark, f"{base}/in", 1), store, other)


def test_stream_ingest_exactly_once(spark, tmp_path):
    base, run = _run(spark, "test-stream-ingest")
    # Made-up statuses for the test; the third is broken JSON.
    lines = ['{"id":"1","content":"<p>a</p>","account":{"id":"7","display_name":"Ana"},'
             '"language":"en","created_at":"2024-01-01T00:00:01.250Z","tags":[{"name":"news"}]}',
             '{"id":"2","content":"b","account":{"id":"8"},"created_at":"2024-01-01T00:00:02Z","tags":[]}',
             '{"id":"3","content":"c"']
    feed = f"{base}/feed"
    spark.createDataFrame([(lines[0],)], "value string").write.mode("append").text(feed)
    from feedpulse.sources.files import stream_feed_lines
    streams.run_ingest(spark, stream_feed_lines(spark, feed, 1), run)
    spark.createDataFrame([(x,) for x in lines[1:]], "value string").write.mode("append").text(feed)
    out = streams.run_ingest(spark, stream_feed_lines(spark, feed, 1), run)
    assert sorted((r.post_id, r.text, r.ts_ms) for r in out.collect()) == [
        (1, "a", T0 + 1250), (2, "b", T0 + 2000)]


def test_compacted_stream_equals_batch(spark):
    base, run = _run(spark, "test-stream-compact")
    run.compact_every = 2
    posts = posts_df(spark)
    _land(posts, f"{base}/in", [f"post_id = {i}" for i in range(1, 12)])
    pairs = language_pairs(language_lines_df(spark))
    grains = [streams.language_grain(spark, run, pairs, "60 seconds", "20 seconds", 15,
                                     delay="0 seconds"),
              streams.preview_grain(spark, run, "20 seconds", 2, delay="0 seconds")]
    streams.run_windowed(spark, streams.stream_posts(spark, f"{base}/in", 1), grains, run, "t5")
    assert grains[0].store._snapshot_upto() is not None
    expected = top_languages(language_counts(posts, pairs, 60_000, 20_000), 15)
    assert _rows(grains[0].store.results(), LANG_COLS) == _rows(expected, LANG_COLS)
    pcols = ["window_start_ms", "rank", "json"]
    assert _rows(grains[1].store.results(), pcols) == _rows(post_preview(posts, 20_000, 2), pcols)


def test_stream_carries_only_columns_that_are_read(spark):
    base, run = _run(spark, "test-stream-columns")
    _land(posts_df(spark), f"{base}/in", ["true"])
    grain = streams.volume_grain(spark, run, "20 seconds", "20 seconds", "batch")
    seen, partials = [], grain.partials
    grain.partials = lambda batch: seen.append(batch.columns) or partials(batch)
    streams.run_windowed(spark, streams.stream_posts(spark, f"{base}/in"), [grain], run, "t6")
    assert seen == [["ts_ms"]]


def test_batch_reads_stored_counts_once_and_only_of_closed_windows(spark, monkeypatch):
    _, run = _run(spark, "test-reads")
    store = streams.volume_grain(spark, run, "1 hour", "1 hour", "hour", delay="0 seconds").store
    hour = 3_600_000
    reads, read = [], VersionedFolder.read

    def counted(self, parts=None, where=None):
        rows = read(self, parts, where)
        if self.path.endswith("/partials"):
            reads.append(sorted(r["_pane"] // hour for r in rows.collect()))
        return rows
    monkeypatch.setattr(VersionedFolder, "read", counted)

    def batch(number, *hours):
        rows = spark.createDataFrame([(None if h is None else h * hour, 1) for h in hours], "_pane bigint, n bigint")
        return sorted((r["window_start_ms"] // hour, r["n_posts"]) for r in store.add_batch(rows, number).collect())

    assert batch(0, 1, 2, 3) == [(1, 1), (2, 1), (3, 1)]
    # Hour 1 is revised, hour 5 closes with the batch; rows without a time are in no window.
    assert batch(1, 1, 1, None, 5) == [(1, 3), (5, 1)]
    assert batch(2) == []
    assert reads == [[1, 2, 3], [1, 1, 1, 5], []]
    store.drain()
    assert sorted((r["window_start_ms"] // hour, r["n_posts"]) for r in store.results().collect()) == [
        (1, 3), (2, 1), (3, 1), (5, 1)]


def test_open_day_is_not_read_before_it_closes(spark, monkeypatch):
    _, run = _run(spark, "test-open-day")
    store = streams.volume_grain(spark, run, "1 day", "1 day", "day").store  # closes 15 minutes late
    day = 86_400_000
    spans, partials = [], store._partials
    monkeypatch.setattr(store, "_partials", lambda upto, wanted=None: spans.append(wanted) or partials(upto, wanted))
    for number in range(2):
        rows = spark.createDataFrame([(5 * day, 1)], "_pane bigint, n bigint")
        assert store.add_batch(rows, number).isEmpty()
    assert not any(a <= 5 * day <= b for wanted in spans for a, b in wanted)
    assert [(r["window_start_ms"], r["n_posts"]) for r in store.drain().collect()] == [(5 * day, 2)]

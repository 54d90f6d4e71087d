import pytest

from feedpulse.operators.hashtag_store import HashtagStore
from feedpulse.operators.hashtags import hashtag_occurrences, hashtag_totals
from feedpulse.operators.heavy_hitters import approx_top_pairs
from feedpulse.session import new_work_dir
from feedpulse.sources.ownership import StoreOwnershipError
from feedpulse.sources.tables import read_posts, read_tag_totals
from tests.golden import posts_df


def _as_dict(df):
    return {(r.hashtag, r.lang): (r.counter, list(r.post_ids)) for r in df.collect()}


def test_apply_twice_changes_once(spark):
    store = HashtagStore(spark, new_work_dir(spark, "test-store")).create()
    posts = posts_df(spark)
    first = store.apply_posts(posts)
    once = _as_dict(store.read())
    assert store.apply_posts(posts) == first
    assert _as_dict(store.read()) == once
    assert once[("spark", "en")] == (3, [1, 5, 5])


def test_merge_appends_sorted_new_ids(spark):
    initial = spark.createDataFrame([("news", "en", 2, [90, 80]), ("old", "en", 1, [7])],
                                    "hashtag string, lang string, counter bigint, post_ids array<bigint>")
    store = HashtagStore(spark, new_work_dir(spark, "test-store")).create(initial)
    posts = posts_df(spark)
    store.apply_posts(posts.where("post_id > 5"), "b")
    store.apply_posts(posts.where("post_id <= 5"), "a")
    got = _as_dict(store.read())
    assert got[("news", "en")] == (5, [90, 80, 1, 2, 11])
    assert got[("old", "en")] == (1, [7])
    counters = {(r.hashtag, r.lang): r.counter for r in store.counters().collect()}
    assert counters == {k: v[0] for k, v in got.items()}


def test_store_refuses_other_checkpoint(spark):
    store = HashtagStore(spark, new_work_dir(spark, "test-store")).create()
    store.bind_checkpoint("/checkpoints/a")
    store.bind_checkpoint("/checkpoints/a")
    with pytest.raises(StoreOwnershipError):
        store.bind_checkpoint("/checkpoints/b")


def test_approx_top_within_bounds(spark, sf_dir):
    occ = hashtag_occurrences(read_posts(spark, sf_dir))
    exact = {(r.hashtag, r.lang): r.counter for r in hashtag_totals(occ).collect()}
    total = sum(exact.values())
    got = {(r.hashtag, r.lang): r.est_counter for r in approx_top_pairs(occ, 0.01, 0.001).collect()}
    for key, true in exact.items():
        if true >= 0.01 * total:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.005 * total
        assert abs(est - exact[key]) <= 0.001 * total


def test_approx_top_tight_summary(spark):
    # Few counters force real pruning; the bound still holds on a skewed made-up stream.
    rows = [("hot", "en")] * 300 + [("warm", "de")] * 120 + [(f"t{i}", "fr") for i in range(400)]
    occ = spark.createDataFrame(rows, "hashtag string, lang string").repartition(4)
    got = {(r.hashtag, r.lang): r.est_counter for r in approx_top_pairs(occ, 0.2, 0.05).collect()}
    n = len(rows)
    assert ("hot", "en") in got and abs(got[("hot", "en")] - 300) <= 0.05 * n
    assert all(k in {("hot", "en"), ("warm", "de")} for k in got)


def test_validation_flags_problems(spark):
    from feedpulse.operators.hashtags import store_problems
    bad = spark.createDataFrame(
        [("a", "en", 1, [1]), ("a", "en", 1, [1]), ("", "en", 1, [1]), ("b", "en", 0, []),
         ("c", "en", 2, [1]), ("d", "en", 1, [4])],
        "hashtag string, lang string, counter bigint, post_ids array<bigint>")
    got = sorted((r.hashtag, r.problem) for r in store_problems(bad).collect())
    assert got == [("", "empty_key"), ("a", "dup_key"), ("a", "dup_key"), ("b", "bad_counter"),
                   ("c", "length_mismatch")]


def test_tag_totals_clean(spark, sf_dir):
    from feedpulse.operators.hashtags import store_problems
    assert store_problems(read_tag_totals(spark, sf_dir)).count() == 0


def test_compaction_keeps_totals(spark):
    store = HashtagStore(spark, new_work_dir(spark, "test-store")).create()
    posts = posts_df(spark)
    store.apply_posts(posts.where("post_id <= 3"), "a")
    store.apply_posts(posts.where("post_id between 4 and 6"), "b")
    before = _as_dict(store.read())
    assert store.compact() == 1
    assert _as_dict(store.read()) == before
    store.apply_posts(posts.where("post_id between 4 and 6"), "b")  # a folded batch replayed
    store.apply_posts(posts.where("post_id > 6"), "c")
    assert store.compact() == 2
    got = _as_dict(store.read())
    assert got == _as_dict(hashtag_totals(hashtag_occurrences(posts)))
    counters = {(r.hashtag, r.lang): r.counter for r in store.counters().collect()}
    assert counters == {k: v[0] for k, v in got.items()}


def test_ids_stay_ascending_through_compaction(spark):
    store = HashtagStore(spark, new_work_dir(spark, "test-fold")).create(
        spark.createDataFrame([("t", "en", 2, [8, 7])],
                              "hashtag string, lang string, counter bigint, post_ids array<bigint>"))
    for i, post_id in enumerate((10, 3, 5)):
        store.apply_posts(spark.createDataFrame(
            [(post_id, 1, "en", ["t"])],
            "post_id bigint, user_id bigint, lang string, hashtags array<string>"), f"b{i}")
        store.compact()
    row = store.read().first()
    assert (row["counter"], row["post_ids"]) == (5, [8, 7, 3, 5, 10])
    assert store.counters().first()["counter"] == 5


def _one_post(spark, post_id):
    return spark.createDataFrame([(post_id, 1, "en", ["t"])],
                                 "post_id bigint, user_id bigint, lang string, hashtags array<string>")


def _files(df):
    return {f.split("part=")[1].split("/")[0] for f in df.inputFiles()}


def test_reads_open_no_folded_part(spark):
    store = HashtagStore(spark, new_work_dir(spark, "test-fold")).create()
    for i in range(9):
        store.apply_posts(_one_post(spark, i), f"b{i}")
        store.fold(every=3)
    # Three folds of three batches each were folded once more.
    live = _files(store.counters()) - {"base"}
    assert len(live) == 1 and live.pop().startswith("fold-2-")
    then = store.live_parts()
    assert store.compact() == 1
    assert _files(store.read()) == {"snapshot-1"} == _files(store.counters())
    store.apply_posts(_one_post(spark, 3), "b3")  # a folded batch replayed
    store.apply_posts(_one_post(spark, 99), "new")
    assert store.read().first()["post_ids"] == [*range(9), 99]
    assert store.counters(then).first()["counter"] == 9


def test_fold_that_stops_half_way(spark):
    store = HashtagStore(spark, new_work_dir(spark, "test-fold")).create()
    for i in range(3):
        store.apply_posts(_one_post(spark, i), f"b{i}")
    record, store._folds.write = store._folds.write, None
    with pytest.raises(TypeError):
        store.compact()
    assert store.read().first()["post_ids"] == [0, 1, 2]
    store._folds.write = record
    assert store.compact() == 1 and store.read().first()["post_ids"] == [0, 1, 2]
    with pytest.raises(FileExistsError):
        store.create()
    with pytest.raises(ValueError):
        store.apply_posts(_one_post(spark, 1), "snapshot-1")

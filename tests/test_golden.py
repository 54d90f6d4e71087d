from feedpulse.operators.hashtags import hashtag_occurrences, hashtag_totals, top_hashtags
from feedpulse.operators.languages import language_pairs
from feedpulse.operators.ranking import language_counts, top_languages, top_users, user_counts
from feedpulse.operators.volume import post_volume
from tests.golden import end_s, language_lines_df, posts_df


def _by_end(rows, key, value):
    out = {}
    for r in sorted(rows, key=lambda r: (r["window_end_ms"], r["rank"])):
        out.setdefault(end_s(r["window_end_ms"]), []).append((r[key], r[value]))
    return out


def test_volume_golden(spark):
    posts = posts_df(spark)
    batch = {end_s(r.window_end_ms): r.n_posts for r in post_volume(posts, 20_000, 20_000).collect()}
    assert batch == {20: 4, 40: 4, 60: 2, 80: 0, 100: 0, 120: 0, 140: 1}
    window = {end_s(r.window_end_ms): r.n_posts for r in post_volume(posts, 60_000, 20_000).collect()}
    assert window == {20: 4, 40: 8, 60: 10, 80: 6, 100: 2, 120: 0, 140: 1, 160: 1, 180: 1}


def test_languages_golden(spark):
    pairs = language_pairs(language_lines_df(spark))
    ranked = top_languages(language_counts(posts_df(spark), pairs, 60_000, 20_000), 15).collect()
    assert _by_end(ranked, "language_name", "n_posts") == {
        20: [("English", 3), ("German", 1)],
        40: [("English", 5), ("German", 1)],
        60: [("English", 6), ("French", 1), ("German", 1)],
        80: [("English", 3), ("French", 1)],
        100: [("English", 1), ("French", 1)],
        140: [("English", 1)], 160: [("English", 1)], 180: [("English", 1)],
    }


def test_raw_lookup_doubles(spark):
    pairs = language_pairs(language_lines_df(spark), dedupe=False)
    ranked = top_languages(language_counts(posts_df(spark), pairs, 60_000, 20_000), 15).collect()
    assert _by_end(ranked, "language_name", "n_posts")[100] == [("French", 2), ("English", 1)]


def test_first_window_equals_first_batch(spark):
    pairs = language_pairs(language_lines_df(spark))
    batch = top_languages(language_counts(posts_df(spark), pairs, 20_000, 20_000), 10).collect()
    window = top_languages(language_counts(posts_df(spark), pairs, 60_000, 20_000), 15).collect()
    assert _by_end(batch, "language_name", "n_posts")[20] == _by_end(window, "language_name", "n_posts")[20]


def test_users_golden(spark):
    pairs = language_pairs(language_lines_df(spark))
    ranked = top_users(user_counts(posts_df(spark), pairs, "en", 60_000, 20_000), 20).collect()
    assert _by_end(ranked, "user_name", "n_posts") == {
        20: [("Ana", 2)], 40: [("Ana", 2), ("Cy", 1)],
        60: [("Ana", 2), (" ", 1), ("Cy", 1)], 80: [(" ", 1), ("Cy", 1)], 100: [(" ", 1)],
        140: [("Ana", 1)], 160: [("Ana", 1)], 180: [("Ana", 1)],
    }
    absent = user_counts(posts_df(spark), pairs, "xx", 60_000, 20_000)
    assert absent.count() == 0


def test_hashtags_golden(spark):
    totals = hashtag_totals(hashtag_occurrences(posts_df(spark)))
    got = {(r.hashtag, r.lang): (r.counter, list(r.post_ids)) for r in totals.collect()}
    assert got == {("spark", "en"): (3, [1, 5, 5]), ("news", "en"): (3, [1, 2, 11]),
                   ("art", "en"): (1, [6]), ("News", "en"): (1, [5]),
                   ("news", "de"): (1, [3]), ("news", "zh-TW"): (1, [8])}
    top = [(r.rank, r.hashtag) for r in top_hashtags(totals, "en").orderBy("rank").collect()]
    assert top == [(1, "spark"), (2, "news"), (3, "art"), (4, "News")]

"""Window arithmetic and rankings against brute-force counting on random posts."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedpulse.operators.languages import language_pairs
from feedpulse.operators.ranking import language_counts, top_languages, top_users, user_counts
from feedpulse.operators.volume import post_volume
from tests.golden import language_lines_df

CODES = ["en", "de", "fr", "EN", None, "", "zu", "xx"]
NAMES = ["Ana", "Bo", " ", "", None, "Cy"]

posts_strategy = st.lists(
    st.tuples(st.integers(-200_000, 400_000), st.sampled_from(CODES), st.sampled_from(NAMES)),
    min_size=1, max_size=40)

SCHEMA = "ts_ms bigint, lang string, user_name string"


def _windows(ts, size, slide):
    """Every multiple of slide s with s <= ts < s + size."""
    first = ((ts - size) // slide) * slide
    return [s for s in range(first, ts + 1, slide) if s <= ts < s + size]


def _lookup():
    return {"en": ["English"], "de": ["German"], "fr": ["French"], "es": ["Spanish; Castilian"],
            "ja": ["Japanese"], "it": ["Italian"], "zh": ["Chinese"], "zu": ["Zulu"]}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=posts_strategy, shape=st.sampled_from([(20_000, 20_000), (60_000, 20_000),
                                                    (15_000, 10_000)]))
def test_language_counts_match_brute_force(spark, rows, shape):
    size, slide = shape
    posts = spark.createDataFrame(rows, SCHEMA).repartition(3)
    pairs = language_pairs(language_lines_df(spark))
    got = {(r.window_start_ms, r.language_name): (r.n_posts, r.rank)
           for r in top_languages(language_counts(posts, pairs, size, slide), None).collect()}
    expected = Counter()
    for ts, lang, _ in rows:
        for name in _lookup().get(lang, []):
            for start in _windows(ts, size, slide):
                expected[(start, name)] += 1
    assert {k: v[0] for k, v in got.items()} == dict(expected)
    for start in {k[0] for k in expected}:
        ranked = sorted((k[1] for k in expected if k[0] == start),
                        key=lambda n: (-expected[(start, n)], n))
        assert [got[(start, n)][1] for n in ranked] == list(range(1, len(ranked) + 1))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=posts_strategy)
def test_sliding_volume_is_sum_of_panes(spark, rows):
    posts = spark.createDataFrame(rows, SCHEMA)
    panes = {r.window_start_ms: r.n_posts for r in post_volume(posts, 5_000, 5_000).collect()}
    for r in post_volume(posts, 15_000, 5_000).collect():
        start = r.window_start_ms
        assert r.n_posts == sum(panes.get(start + k * 5_000, 0) for k in range(3))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=posts_strategy)
def test_user_counts_independent_of_partitioning(spark, rows):
    pairs = language_pairs(language_lines_df(spark))
    results = []
    for parts in (1, 5):
        posts = spark.createDataFrame(rows, SCHEMA).repartition(parts)
        ranked = top_users(user_counts(posts, pairs, "en", 60_000, 20_000), 20)
        results.append(sorted(tuple(r) for r in ranked.collect()))
    assert results[0] == results[1]

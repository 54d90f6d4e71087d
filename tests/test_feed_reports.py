"""Feed health and related hashtags against plain restatements on skewed, made-up input."""

import math
import random
from collections import defaultdict
from itertools import permutations

from feedpulse.operators.feed_health import exact_percentiles, feed_health
from feedpulse.operators.related_hashtags import pair_counts, related_hashtags


def test_percentiles_of_a_crowded_group(spark):
    draw = random.Random(2)
    rows = [(0, int(draw.expovariate(1 / 5e5)) - 9000) for _ in range(3000)] + [(1, 5)] * 4 + [(2, -(1 << 40)), (2, 7)]
    df = spark.createDataFrame(rows, "g int, v bigint").repartition(6)
    got = {r.g: (r.low, r.high) for r in exact_percentiles(df, "g", "v", {"low": 50, "high": 99}).collect()}
    for g in range(3):
        values = sorted(v for k, v in rows if k == g)
        assert got[g] == tuple(values[math.ceil(len(values) * p / 100) - 1] for p in (50, 99))


def test_feed_health_of_a_short_feed(spark):
    status = ('{"id":"%d","created_at":"2026-03-14T09:00:00Z","content":"x","account":{"id":"1"},"tags":[]}')
    lines = [(1, 10, status % 7), (2, 20, "no json"), (3, 30, status % 8), (5, 200, status % 8), (4, 201, status % 7)]
    df = spark.createDataFrame(lines, "line_id bigint, second int, line string").selectExpr(
        "line_id", "timestamp'2026-03-14 09:00:00' + make_dt_interval(0, 0, 0, second) AS received_at", "line")
    got = [tuple(r)[1:] for r in feed_health(df).orderBy("window_start_ms").collect()]
    assert got == [(3, 1, 0, 10_000, 30_000, 30_000), (0, 0, 0, None, None, None), (0, 0, 0, None, None, None),
                   (2, 0, 2, 200_000, 201_000, 201_000)]
    assert feed_health(df.limit(0)).count() == 0


def test_related_hashtags_of_a_popular_tag(spark):
    draw = random.Random(3)
    tags = [f"t{i}" for i in range(30)] + ["News", "", None]
    rows = [(draw.randrange(150), draw.choice(("en", "en", "de", "", None)),
             ["news", *draw.choices(tags, k=draw.randrange(4))]) for _ in range(400)]
    posts = spark.createDataFrame(rows + rows[:50], "post_id bigint, lang string, hashtags array<string>")
    used = defaultdict(set)
    for post_id, lang, hashtags in rows:
        for a, b in permutations({t for t in hashtags if t}, 2) if lang else ():
            used[lang, a, b].add(post_id)
    expected = {}
    for (lang, a, b), ids in sorted(used.items(), key=lambda kv: (len(kv[1]), kv[0][2]), reverse=True):
        found = expected.setdefault((a, lang), [])
        if len(found) < 10:
            found.append((b, len(ids)))
    got = defaultdict(list)
    for r in sorted(related_hashtags(posts).collect(), key=lambda r: r["rank"]):
        got[r.hashtag, r.lang].append((r.related_hashtag, r.n_posts))
    assert got == expected
    # One row stands for both sides of a pair, so their counts agree before the cut.
    assert all(r.a < r.b for r in pair_counts(posts).collect())
    plan = related_hashtags(posts)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan

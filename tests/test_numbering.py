"""Running numbers equal one global sort, whatever the number of ranges."""

import random

from pyspark.sql import functions as F

from feedpulse.operators.numbering import numbered


def test_numbers_equal_a_global_sort(spark):
    draw = random.Random(1)
    rows = [(draw.randrange(40), i) for i in range(500)]
    df = spark.createDataFrame(rows, "score int, i int").repartition(7)
    out = numbered(df, [F.desc("score"), F.col("i")], "place")
    assert out.columns == ["score", "i", "place"]
    expected = {key: place for place, key in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])), 1)}
    assert {(r.score, r.i): r.place for r in out.collect()} == expected
    assert numbered(df.limit(0), [F.col("i")]).count() == 0


def test_numbers_start_anew_in_each_group(spark):
    rows = [(None if i % 7 == 0 else i % 7 // 3, i) for i in range(90)]
    df = spark.createDataFrame(rows, "part int, i int").repartition(5)
    got = {(r.part, r.i): r["rank"] for r in numbered(df, [F.desc("i")], within=["part"]).collect()}
    for part in (None, 0, 1, 2):
        members = sorted((i for p, i in rows if p == part), reverse=True)
        assert [got[part, i] for i in members] == list(range(1, len(members) + 1))

"""The archive equals one pass over all deliveries, however they are split, ordered or replayed."""

import random

import pytest
from pyspark.sql import functions as F

from feedpulse.operators.ingest import convert_statuses
from feedpulse.operators.post_archive import PostArchive
from feedpulse.plans.jobs import post_archive_job
from feedpulse.schemas import POST_SCHEMA
from feedpulse.session import new_work_dir
from feedpulse.sources.ownership import StoreOwnershipError
from feedpulse.sources.tables import read_status_lines
from feedpulse.streaming.jobs import StreamRun

SCHEMA = POST_SCHEMA + ", line_id bigint"


def _deliveries(n=120):
    """Made-up deliveries of few posts, some of other periods, with edits and nulls."""
    draw = random.Random(4)
    rows = []
    for line_id in range(n):
        post_id = draw.choice((7, -3, 5 << 36, (5 << 36) + 1, (9 << 40) + draw.randrange(6)))
        rows.append((post_id, draw.choice((None, "", f"text {line_id}")), 1, None, draw.choice(("en", None)),
                     line_id * 10, [f"t{line_id}", None], line_id))
    return rows


def _expected(rows):
    out = {}
    for row in sorted(set(map(repr, rows))):
        row = eval(row)
        newest, lines = out.get(row[0], (row, set()))
        out[row[0]] = (max(newest, row, key=lambda r: r[-1]), lines | {row[-1]})
    return sorted(repr((*newest, len(lines))) for newest, lines in out.values())


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_order_and_split_do_not_matter(spark):
    rows = _deliveries()
    for seed, batches in ((1, 1), (2, 3), (3, 5)):
        shuffled = rows + rows[:20]  # some lines are read again
        random.Random(seed).shuffle(shuffled)
        archive = PostArchive(spark, new_work_dir(spark, "test-archive"), buckets=4)
        for batch in range(batches):
            archive.apply(spark.createDataFrame(shuffled[batch::batches], SCHEMA), batch)
        assert _rows(archive.read()) == _expected(rows)


def test_replayed_and_half_written_batches(spark):
    rows, path = _deliveries(), new_work_dir(spark, "test-archive")
    first, second = (spark.createDataFrame(part, SCHEMA) for part in (rows[:70], rows[70:]))
    PostArchive(spark, path).apply(first, 0)
    archive = PostArchive(spark, path)
    archive._lists.write = None  # this attempt dies before its list is written
    with pytest.raises(TypeError):
        archive.apply(second, 1)
    assert _rows(PostArchive(spark, path).read()) == _expected(rows[:70])
    for _ in range(2):
        PostArchive(spark, path).apply(second, 1)
    assert _rows(PostArchive(spark, path).read()) == _expected(rows)
    with pytest.raises(ValueError):
        PostArchive(spark, path, buckets=9).read()


def test_only_touched_buckets_are_written(spark):
    archive = PostArchive(spark, new_work_dir(spark, "test-archive"))
    rows = [(i << 36, "x", 1, "a", "en", i, [], i) for i in range(40)]
    archive.apply(spark.createDataFrame(rows, SCHEMA), 0)
    before = archive._live()
    archive.apply(spark.createDataFrame([(*rows[3][:7], 99)], SCHEMA), 1)
    changed = {b for b, folder in archive._live().items() if folder != before.get(b)}
    assert len(before) > 20 and len(changed) == 1
    assert archive.read().where("n_deliveries = 2").count() == 1
    archive.apply(spark.createDataFrame([], SCHEMA), 2)
    assert archive.read().count() == 40


def test_job_restarts_and_equals_one_pass(spark, sf_dir):
    base = new_work_dir(spark, "test-archive-job")
    lines = read_status_lines(spark, sf_dir)
    run = StreamRun(f"{base}/ck", f"{base}/out", max_files_per_trigger=1)
    for part in ("line_id % 3 = 2", "line_id % 3 < 2"):  # lands out of order; the job stops in between
        lines.where(part).coalesce(1).write.mode("append").json(f"{base}/feed")
        got = post_archive_job(spark, f"{base}/feed", f"{base}/archive", run)
    converted = convert_statuses(lines, keep=("line_id",))
    counts = converted.groupBy("post_id").agg(F.max("line_id").alias("line_id"), F.count("*").alias("n_deliveries"))
    expected = converted.join(counts, ["post_id", "line_id"]).select(*got.columns)
    assert _rows(got) == _rows(expected)
    with pytest.raises(StoreOwnershipError):
        post_archive_job(spark, f"{base}/feed", f"{base}/archive", StreamRun(f"{base}/other", f"{base}/out"))

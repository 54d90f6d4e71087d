"""The post archive: one current row per post, from a feed that delivers posts repeatedly.

The archive is split into buckets.  A batch reads only the buckets that its posts fall in,
merges its rows, and writes these buckets anew; all others stay where they are.  Posts of the
same quarter of an hour share a bucket, so a batch of fresh posts touches few, and each late
one adds one at most.  After every batch a list says in which folder each bucket's live rows
are::

    data/batch=<id>/<attempt>/posts/bucket=<n>/       current rows
    data/batch=<id>/<attempt>/deliveries/bucket=<n>/  (post_id, line_id) of every delivery
    lists/                                            bucket -> folder, one list per batch

A batch starts from the list of the batch before it, so a retried or replayed one gives the
archive that it gave before, and a batch that dies half-way leaves the last list in force.
The newest line of a post wins and deliveries are told apart by their line, so neither the
order of lines nor their split into batches shows.  No file is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.schemas import POST_COLUMNS, POST_SCHEMA
from feedpulse.sources.ownership import bind_checkpoint
from feedpulse.sources.versioned import VersionedFolder

_POSTS = POST_SCHEMA + ", line_id bigint, n_deliveries bigint"
_DELIVERIES = "post_id bigint, line_id bigint"
# Ids hold the creation time in their high bits; posts that agree above this bit, about 17
# minutes of them, share a bucket.
_PERIOD_BITS = 36


class PostArchive:
    """``buckets`` must stay the same for the life of an archive; more make each one smaller."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 256):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets
        self._lists = VersionedFolder(spark, f"{self.path}/lists", "bucket int, folder string, buckets int",
                                      "batch", "bigint")
        # The last batch that this object applied, and the live folders after it.
        self._latest: tuple[int, dict[int, str]] | None = None

    def _live(self, before: int | None = None) -> dict[int, str]:
        """Folder of every bucket's live rows; ``before`` a batch, or now."""
        if before is not None and self._latest is not None and self._latest[0] < before:
            return self._latest[1]
        batches = self._lists.keys()
        if batches is None:
            return {}
        if before is not None:
            batches = batches.where(F.col("batch") < before)
        newest = batches.agg(F.max("batch")).first()[0]
        rows = [] if newest is None else self._lists.read(F.col("batch") == newest).collect()
        if any(r["buckets"] != self.buckets for r in rows):
            raise ValueError(f"{self.path} has {rows[0]['buckets']} buckets, not {self.buckets}")
        return {r["bucket"]: r["folder"] for r in rows}

    def _stored(self, live: dict[int, str], table: str, schema: str) -> DataFrame:
        folders = [f"{self.path}/{folder}/{table}/bucket={bucket}" for bucket, folder in live.items()]
        return self.spark.read.schema(schema).parquet(*folders) if folders \
            else self.spark.createDataFrame([], schema)

    def _bucket(self) -> Column:
        period = F.shiftright("post_id", _PERIOD_BITS)
        return F.pmod(F.xxhash64(period), F.lit(self.buckets)).cast("int").alias("bucket")

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Merge one batch of converted lines: the post columns and ``line_id``."""
        live = self._live(before=batch_id)
        new = lines.select(*POST_COLUMNS, "line_id").persist()
        try:
            touched = [r["bucket"] for r in new.select(self._bucket()).distinct().collect()]
            if not touched:
                return
            old = {b: live[b] for b in touched if b in live}
            folder = f"data/batch={batch_id}/{uuid.uuid4().hex}"
            deliveries = self._stored(old, "deliveries", _DELIVERIES) \
                .unionByName(new.select("post_id", "line_id")).distinct()
            self._write(deliveries, f"{folder}/deliveries")
            counts = self._stored(dict.fromkeys(touched, folder), "deliveries", _DELIVERIES) \
                .groupBy("post_id").agg(F.count("*").alias("n_deliveries"))
            versions = self._stored(old, "posts", _POSTS).drop("n_deliveries").unionByName(new)
            newest = versions.groupBy("post_id").agg(
                F.max_by(F.struct(*[c for c in versions.columns if c != "post_id"]), "line_id").alias("row"))
            self._write(newest.select("post_id", "row.*").join(counts, "post_id"), f"{folder}/posts")
        finally:
            new.unpersist()
        live = live | dict.fromkeys(touched, folder)
        self._lists.write(self.spark.createDataFrame(
            [(b, f, self.buckets) for b, f in live.items()], "bucket int, folder string, buckets int"), batch_id)
        self._latest = (batch_id, live)

    def _write(self, rows: DataFrame, folder: str) -> None:
        # Rebalancing writes few files and still splits a full bucket over many tasks.
        rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket") \
            .write.partitionBy("bucket").parquet(f"{self.path}/{folder}")

    def read(self) -> DataFrame:
        """Every post once, as its newest line has it, with the number of its deliveries."""
        return self._stored(self._live(), "posts", _POSTS)

    def bind_checkpoint(self, checkpoint: str) -> None:
        """Tie the archive to one streaming checkpoint; refuse any other."""
        bind_checkpoint(self.spark, self.path, checkpoint, fed=self._lists.keys() is not None)

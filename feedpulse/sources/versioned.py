"""Append-only folders of keyed parts, where rewriting a part never deletes anything.

Each write of a part (a micro-batch version, an applied delta, a snapshot) goes to a
new attempt folder, and a one-row commit record is written once the data is in place::

    data/<key>=<value>/attempt=<id>/...      the rows of one attempt
    commits/<key>=<value>/attempt=<id>/      written after the rows, marks them complete

Readers keep, for every part, the newest attempt that has a commit record.  A retried
write therefore replaces what readers see without removing the earlier files, and an
attempt that died half-way is never read.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _missing(exc: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)


class VersionedFolder:
    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, key_type: str,
                 partition_by: Sequence[str] = (), partition_schema: str = ""):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key, self.key_type = key, key_type
        self.partition_by = list(partition_by)
        self.partition_schema = partition_schema

    def write(self, rows: DataFrame, value) -> str:
        """Write ``rows`` as a new attempt of part ``value`` and commit it; returns its folder."""
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        where = f"{self.key}={value}/attempt={attempt}"
        rows.write.mode("errorifexists").partitionBy(*self.partition_by) \
            .parquet(f"{self.path}/data/{where}")
        self.spark.range(1, numPartitions=1).select(F.lit(time.time_ns() // 1_000_000).alias("committed_ms")) \
            .write.mode("errorifexists").parquet(f"{self.path}/commits/{where}")
        return f"{self.path}/data/{where}"

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(
                f"committed_ms bigint, {self.key} {self.key_type}, attempt string") \
                .parquet(f"{self.path}/commits")
        except Exception as exc:
            if _missing(exc):
                return None
            raise

    def read(self, parts=None, where=None) -> DataFrame | None:
        """Rows of the newest committed attempt of every part.

        ``parts`` filters on the part key (and prunes folders); ``where`` filters rows.
        """
        commits = self.commits()
        if commits is None:
            return None
        extra = f", {self.partition_schema}" if self.partition_schema else ""
        data = self.spark.read.schema(
            f"{self.schema}{extra}, {self.key} {self.key_type}, attempt string") \
            .parquet(f"{self.path}/data")
        if parts is not None:
            commits, data = commits.where(parts), data.where(parts)
        if where is not None:
            data = data.where(where)
        newest = commits.groupBy(self.key).agg(F.max("attempt").alias("attempt"))
        return data.join(newest, [self.key, "attempt"], "left_semi").drop("attempt")

    def keys(self) -> DataFrame | None:
        """The committed part values."""
        commits = self.commits()
        return None if commits is None else commits.select(self.key).distinct()

"""Intermediate tables, written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.session import new_work_dir


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet and read again.

    Later steps start from the files, so a lost executor costs its own tasks and not
    the steps before, and a table that is read twice is computed once.
    """
    return _stored(df, new_work_dir(df.sparkSession, purpose))


class Scratch:
    """Stored tables that only the steps inside a ``with`` block read.

    They are deleted when the block ends, so what outlives it has to be stored outside.
    Only folders that ``saved`` made here are deleted.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, []

    def saved(self, df: DataFrame, purpose: str) -> DataFrame:
        path = new_work_dir(self.spark, purpose)
        self.paths.append(path)
        return _stored(df, path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        for name in self.paths:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        # Executors keep a shuffle's files until the driver has collected its plan.
        self.spark._jvm.System.gc()


# Rows of a keyed table of numbers that may be sent to every task: a few dozen MB.
BROADCAST_ROWS = 500_000


def sent_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A saved table, marked for broadcast if it has at most ``rows`` rows; else it is shuffled."""
    return F.broadcast(table) if table.count() <= rows else table

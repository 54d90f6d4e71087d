"""Batch readers for the feed's Parquet tables.

Each reader selects only the columns a job needs so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedpulse.session import new_work_dir


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over every core before CPU-heavy per-row work when input splits are few.

    A table stored as a few large row groups scans as a few tasks; parsing JSON and
    HTML row by row then leaves most cores idle.  With at least as many splits as
    the cluster has cores (the normal case for large tables) nothing changes and no
    shuffle is added.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read again, for steps that read it several times."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_posts(spark: SparkSession, data_dir: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "posts", columns)


def read_status_lines(spark: SparkSession, data_dir: str,
                      columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "status_lines", columns)


def read_language_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "language_lines", ["line_no", "line"])


def read_tag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tag_totals", ["hashtag", "lang", "counter", "post_ids"])


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pages", ["page_id", "html"])

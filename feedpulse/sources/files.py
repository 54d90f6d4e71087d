"""Readers for landed files: JSON-lines status feeds and the tab-separated language file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.schemas import STATUS_LINES_SCHEMA


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON lines as ``(line_id, received_at, source_file, line)``.

    ``received_at`` is the landing file's modification time and ``line_id`` a
    number that grows with the file and the position inside it.
    """
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.col("_metadata.file_modification_time").alias("received_at"),
                    F.col("_metadata.file_path").alias("source_file"),
                    F.col("value").alias("line")))


def stream_feed_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """The landed JSON-lines folder as an unbounded stream of lines.

    ``line_id`` is not known in a stream; rows carry ``received_at`` (file
    modification time) and ``source_file`` instead.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.load(path)
            .select(F.col("_metadata.file_modification_time").alias("received_at"),
                    F.col("_metadata.file_path").alias("source_file"),
                    F.col("value").alias("line")))


def stream_landed_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                          ) -> DataFrame:
    """Landed JSON lines that carry their landing data, as an unbounded stream.

    Each line is an object with ``line_id``, ``received_at``, ``source_file`` and ``line``, the
    status as it came.
    """
    reader = spark.readStream.schema(STATUS_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(path)


def read_language_file(spark: SparkSession, path: str) -> DataFrame:
    """The tab-separated language file as ``(line_no, line)``.

    The file is a small lookup (hundreds of lines), so numbering its lines in one
    ordered window is cheap.  Hadoop's line reader already drops a CR before LF.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_pos"))
    numbered = Window.partitionBy("_file").orderBy("_pos")
    return lines.select(F.row_number().over(numbered).cast("bigint").alias("line_no"), "line")

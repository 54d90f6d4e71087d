"""Status ingest: landed JSON statuses to typed post rows.

A line converts when it is a JSON object whose ``id`` and ``account.id`` are strings
holding a signed 64-bit integer, whose ``account``, ``content`` and ``tags`` are
present and non-null, whose ``tags`` hold no null, and whose ``created_at`` is an
ISO-8601 instant with a zone on a real calendar date.  Everything else is dropped
from the post table and reported, with the first failed check, by
:func:`status_rejects`.  Absent and null fields count alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.html import html_to_text
from feedpulse.functions.parsing import iso_instant_ms, json_string_long
from feedpulse.schemas import POST_COLUMNS, POST_SCHEMA, STATUS_SCHEMA

# Reasons a status is rejected, in the order they are checked.
REJECT_REASONS = ("bad_json", "bad_id", "no_account", "bad_account_id", "no_content",
                  "no_tags", "null_tag", "bad_created_at")


def _is_one_object(line: Column) -> Column:
    """The line is one JSON object with nothing after it (a parser stops at its end)."""
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    return F.json_object_keys(line).isNotNull() & F.coalesce(alone, F.lit(False)) \
        & line.rlike(r"\}\s*\z")


def parse_status_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed status ``_s``, the object test and the strict scalar fields."""
    line = F.col(line_col)
    # The parsed status comes out of a one-element generator: filters on its fields
    # are then not pushed below it, so each line is parsed once, not once per check.
    parsed = lines.select(
        "*", _is_one_object(line).alias("_is_object"),
        F.explode(F.array(F.from_json(line, STATUS_SCHEMA))).alias("_s"))
    s = F.col("_s")
    return parsed.withColumns({
        "_post_id": F.when(F.col("_is_object"), json_string_long(s["id"])),
        "_user_id": F.when(F.col("_is_object"), json_string_long(s["account"]["id"])),
        "_ts_ms": F.when(F.col("_is_object"), iso_instant_ms(s["created_at"])),
    })


def _reject_reason() -> Column:
    s = F.col("_s")
    checks = [
        ("bad_json", ~F.col("_is_object")),
        ("bad_id", F.col("_post_id").isNull()),
        ("no_account", s["account"].isNull()),
        ("bad_account_id", F.col("_user_id").isNull()),
        ("no_content", s["content"].isNull()),
        ("no_tags", s["tags"].isNull()),
        ("null_tag", F.exists(s["tags"], lambda t: t.isNull())),
        ("bad_created_at", F.col("_ts_ms").isNull()),
    ]
    reason = None
    for name, failed in checks:
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return reason


def convert_statuses(lines: DataFrame, line_col: str = "line",
                     keep: Sequence[str] = ()) -> DataFrame:
    """Valid statuses as the seven post columns (plus any ``keep`` columns).

    Text is the HTML content as a reader sees it; ``user_name`` and ``lang`` are kept
    as sent, null and empty included; hashtags are the tag names in order.
    """
    s = F.col("_s")
    return (parse_status_fields(lines, line_col)
            .where(_reject_reason().isNull())
            .select(
                F.col("_post_id").alias("post_id"),
                html_to_text(s["content"]).alias("text"),
                F.col("_user_id").alias("user_id"),
                s["account"]["display_name"].alias("user_name"),
                s["language"].alias("lang"),
                F.col("_ts_ms").alias("ts_ms"),
                s["tags"]["name"].alias("hashtags"),
                *keep))


def with_post_day(posts: DataFrame) -> DataFrame:
    """Add ``day``, the UTC creation date, which the post table is partitioned by."""
    return posts.withColumn("day", F.to_date(F.timestamp_millis(F.col("ts_ms"))))


def write_post_table(posts: DataFrame, path: str) -> None:
    """Write posts partitioned by creation day, for time-pruned reads.

    Rows are rebalanced by day before writing: adaptive execution splits the busiest
    day over many tasks and merges sparse days (old posts arriving late) into few,
    so neither one task nor a flood of small files carries the write.  ``path`` must
    not exist yet.
    """
    (with_post_day(posts).hint("rebalance", "day")
     .write.mode("errorifexists").partitionBy("day").parquet(path))


def read_post_table(spark, path: str) -> DataFrame:
    """The post table written by :func:`write_post_table`, as the seven post columns."""
    return spark.read.schema(POST_SCHEMA + ", day date").parquet(path).select(*POST_COLUMNS)


def status_outcomes(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """``post_id`` and ``ts_ms`` of every line, and the first failed check, null if it converts."""
    return parse_status_fields(lines, line_col).select(
        *keep, F.col("_post_id").alias("post_id"), F.col("_ts_ms").alias("ts_ms"), _reject_reason().alias("reason"))


def status_rejects(lines: DataFrame, line_col: str = "line",
                   keep: Sequence[str] = ("line_id", "source_file")) -> DataFrame:
    """Quarantine report: one row per dropped line with the first failed check."""
    return (parse_status_fields(lines, line_col)
            .withColumn("reason", _reject_reason())
            .where(F.col("reason").isNotNull())
            .select(*keep, "reason"))


def status_field_values(lines: DataFrame, line_col: str = "line",
                        keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Strictly parsed ``post_id``, ``user_id`` and ``ts_ms`` of every line; null if invalid."""
    return (parse_status_fields(lines, line_col)
            .select(*keep, F.col("_post_id").alias("post_id"),
                    F.col("_user_id").alias("user_id"), F.col("_ts_ms").alias("ts_ms")))


def content_text(lines: DataFrame, line_col: str = "line",
                 keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Plain text of every line whose JSON object carries a non-null string content."""
    content = F.from_json(F.col(line_col), "content variant")["content"]
    is_string = F.schema_of_variant(content) == F.lit("STRING")
    return (lines.where(F.json_object_keys(F.col(line_col)).isNotNull() & is_string)
            .select(*keep, html_to_text(F.variant_get(content, "$", "string")).alias("text")))


__all__ = ["REJECT_REASONS", "POST_COLUMNS", "convert_statuses", "status_rejects",
           "status_field_values", "status_outcomes", "content_text", "parse_status_fields", "write_post_table",
           "read_post_table", "with_post_day"]

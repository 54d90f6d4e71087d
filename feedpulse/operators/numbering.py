"""Running numbers over a whole table, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.joins import small_side
from feedpulse.session import new_work_dir

# monotonically_increasing_id holds the partition above this bit and the row's place below.
_PLACE_BITS = 33


def numbered(rows: DataFrame, order: Sequence[Column], name: str = "rank",
             within: Sequence[str] = ()) -> DataFrame:
    """``rows`` with their number (1, 2, ...) in ``order`` as the column ``name``.

    Numbers start anew for each value of the columns ``within``, if given.

    Rows are dealt out by ranges of the order and sorted range by range.  A row's number is
    its place in its range plus the rows of all ranges before, so only one count per range
    reaches Spark's driver.  The sorted rows are written to the shared folder first: places
    then stay the same however often the result is read.  Rows that tie in every column of
    ``order`` are numbered in any order.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "numbered")
    placed = rows.orderBy(*within, *order).withColumn("_place", F.monotonically_increasing_id())
    placed.write.parquet(path)
    stored = spark.read.schema(placed.schema).parquet(path)
    part = F.shiftright("_place", _PLACE_BITS)
    offsets, total = [(-1, 0)], 0
    for key, size in sorted(stored.groupBy(part).count().collect()):
        offsets.append((key, total))
        total += size
    before = spark.createDataFrame(offsets, "_part bigint, _before bigint")
    place = F.col("_place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    counted = stored.join(F.broadcast(before), part == F.col("_part")) \
        .select(*rows.columns, (F.col("_before") + place + 1).alias(name))
    if not within:
        return counted
    keys = {f"_key{i}": c for i, c in enumerate(within)}
    first = counted.groupBy(*[F.col(c).alias(key) for key, c in keys.items()]).agg(F.min(name).alias("_first"))
    # Null-safe, so that rows without a value are numbered too.
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(key)) for key, c in keys.items()])
    return counted.join(small_side(first), same).select(
        *rows.columns, (F.col(name) - F.col("_first") + 1).alias(name))

"""Ties a durable table to the one streaming checkpoint that feeds it."""

from __future__ import annotations

from pyspark.sql import SparkSession


class StoreOwnershipError(RuntimeError):
    """The table belongs to another streaming checkpoint."""


def bind_checkpoint(spark: SparkSession, path: str, checkpoint: str, fed: bool) -> None:
    """Record ``checkpoint`` as the owner of the table at ``path``, or refuse any other.

    A new checkpoint numbers its batches from 0 again, so they would be taken for retries of
    the first run's.  ``fed`` says whether batches of a stream are in the table already.
    """
    record = f"{path}/_owner"
    owner = _owner(spark, record)
    if owner is None:
        if fed:
            raise StoreOwnershipError(f"{path} was fed by a stream without an owner record")
        spark.createDataFrame([(checkpoint,)], "checkpoint string").write.mode("errorifexists").json(record)
    elif owner != checkpoint:
        raise StoreOwnershipError(f"{path} belongs to checkpoint {owner!r}, not {checkpoint!r}")


def _owner(spark: SparkSession, record: str) -> str | None:
    try:
        row = spark.read.schema("checkpoint string").json(record).first()
    except Exception as exc:  # the record is absent until the first bind
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return row["checkpoint"] if row else None

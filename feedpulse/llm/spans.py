"""Places of pattern matches in a text, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches are placed in blocks of this many, so that the cost stays near linear in their number.
BLOCK = 256


def matches(text: Column, pattern: str | Column) -> Column:
    """Array of (match, gap): the leftmost non-overlapping matches, each with the text before it.

    A gap reaches back to the end of the match before.  The pattern must not match the
    empty string.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    return F.filter(
        F.zip_with(found, F.split(text, pattern, -1),
                   lambda match, gap: F.struct(match.alias("match"), gap.alias("gap"))),
        lambda p: p["match"].isNotNull())


def _append(done: Column, item: Column, at: Column) -> Column:
    return F.struct(at.cast("bigint").alias("at"),
                    F.concat(done["places"], F.array(item)).alias("places"))


def places(found: Column, measure: Callable[[Column], Column] = F.char_length) -> Column:
    """Array of (start, end) for ``matches``, counted by ``measure``: characters, or words."""
    place = "struct<start:bigint,end:bigint>"
    sizes = F.transform(found, lambda p: F.struct(
        measure(p["gap"]).cast("bigint").alias("gap"),
        measure(p["match"]).cast("bigint").alias("match")))

    def within(block: Column, start: Column) -> Column:
        return F.aggregate(
            block, F.struct(start.cast("bigint").alias("at"),
                            F.array().cast(f"array<{place}>").alias("places")),
            lambda done, p: _append(done, F.struct(
                (done["at"] + p["gap"]).alias("start"),
                (done["at"] + p["gap"] + p["match"]).alias("end")),
                done["at"] + p["gap"] + p["match"]))

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(found) - 1) / BLOCK).cast("int")),
        lambda b: F.slice(sizes, b * BLOCK + 1, BLOCK))
    placed = F.aggregate(
        blocks, F.struct(F.lit(0).cast("bigint").alias("at"),
                         F.array().cast(f"array<array<{place}>>").alias("places")),
        lambda done, block: F.transform(
            F.array(within(block, done["at"])),
            lambda x: _append(done, x["places"], x["at"]))[0],
        lambda done: F.flatten(done["places"]))
    return F.when(F.size(found) > 0, placed).otherwise(F.array().cast(f"array<{place}>"))

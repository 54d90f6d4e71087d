"""Fill-in-the-middle training texts: each text cut in three, its middle moved to the end.

A text is cut after whole units: characters, words or lines.  Its UTF-8 bytes are split into
blocks of fixed size, and a Fenwick tree over the blocks holds how many units and how many
code points start in each.  A cut is found by descending the tree to its block and looking
for the boundary only there, so a long text needs no list of its units.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ship this module's task code by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1024
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _characters(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _words(data: np.ndarray) -> np.ndarray:
    space = np.isin(data, np.frombuffer(b" \t\n\r\f\v", np.uint8))
    return ~space & np.concatenate([[True], space[:-1]])


def _lines(data: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], data[:-1] == ord("\n")])


# For each unit, the function that marks the bytes of a text at which one starts.
UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "characters": _characters, "words": _words, "lines": _lines}


class BlockTree:
    """Fenwick tree over the blocks of one text, with two counts per node: units, code points."""

    def __init__(self, data: bytes, unit: str = "characters"):
        raw = np.frombuffer(data, np.uint8)
        self.characters = _characters(raw)
        self.units = self.characters if unit == "characters" else UNITS[unit](raw)
        blocks = np.arange(0, len(raw), BLOCK_BYTES)
        running = np.zeros((len(blocks) + 1, 2), np.int64)
        if len(blocks):
            running[1:, 0] = np.add.reduceat(self.units, blocks, dtype=np.int64).cumsum()
            running[1:, 1] = np.add.reduceat(self.characters, blocks, dtype=np.int64).cumsum()
        node = np.arange(len(running))
        self.tree = running - running[node - (node & -node)]
        self.n_units, self.n_characters = running[-1].tolist()

    def characters_before(self, unit: int) -> int:
        """Code points before the given unit (from 0); what precedes the first unit belongs to it."""
        if unit <= 0:
            return 0
        if unit >= self.n_units:
            return self.n_characters
        block, left, passed = 0, unit, 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            after = block + step
            if after < len(self.tree) and self.tree[after, 0] <= left:
                block = after
                left -= int(self.tree[after, 0])
                passed += int(self.tree[after, 1])
            step >>= 1
        start = block * BLOCK_BYTES
        boundary = np.flatnonzero(self.units[start:start + BLOCK_BYTES])[left]
        return passed + int(np.count_nonzero(self.characters[start:start + boundary]))


def cut_places(unit: str = "characters") -> Callable[..., Column]:
    """Column function (text's bytes, draw, draw) -> units of the text, code points to each cut.

    Each draw is a non-negative number; its remainder by the number of units plus one is the
    number of units before the cut.
    """
    @F.pandas_udf("n_units bigint, first bigint, second bigint")
    def cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
        found = []
        for data, a, b in zip(texts, one, other):
            tree = BlockTree(data, unit)
            places = tree.n_units + 1
            found.append((tree.n_units, *(tree.characters_before(x)
                                          for x in sorted((a % places, b % places)))))
        return pd.DataFrame(found, columns=["n_units", "first", "second"], dtype="int64")
    return cuts


def infilled(docs: DataFrame, unit: str = "characters", percent: int = 90,
             suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """``doc_id, n_units, form, prefix_chars, middle_chars, output`` of every document.

    ``percent`` of the documents are cut.  Form ``psm`` writes prefix, suffix, middle, and
    ``spm``, for ``suffix_first_percent`` of them, suffix, prefix, middle, each behind its
    marker.  The rest stay as they are: form ``plain``, counts null.  So do empty texts and
    those that hold a marker, which could not be put together again.  A null text reads as an
    empty one.  All draws depend on the seed and the id alone (a null id draws as an empty
    one), so equal rows are cut alike.  Other columns of ``docs`` are not returned.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")

    text = F.coalesce(F.col("text"), F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (draw(2) % 100 >= percent), "plain")
            .when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = docs.select("doc_id", text.alias("text"), form.alias("form"),
                       cut_places(unit)(F.encode(text, "UTF-8"), draw(0), draw(1)).alias("cut"))
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), first.cast("int")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", (first + 1).cast("int"), (second - first).cast("int")))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", (second + 1).cast("int"), F.char_length("text")))
    cut = F.col("form") != "plain"
    return rows.select(
        "doc_id", "cut.n_units", "form", F.when(cut, first).alias("prefix_chars"),
        F.when(cut, second - first).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("text")).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``infilled`` was given, from its output and form."""
    def joined(parts: Column) -> Column:
        return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])) \
            .otherwise(F.concat(parts[2], parts[3], parts[1]))
    # The one-element array keeps the split from running once for each part.
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "plain", output).otherwise(F.transform(F.array(parts), joined)[0])

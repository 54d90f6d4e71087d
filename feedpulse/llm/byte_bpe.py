"""Byte-level BPE: texts to token ids and back.

The distinct pieces of a batch are encoded together: pieces of like length are the rows
of a padded matrix, and in every round each row merges its leftmost pair of the lowest
rank.  Rows without a pair to merge leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.iinfo(np.int64).max
# Longer pieces are merged one by one with a queue, in the same order.
LONGEST_ROW = 512
REMEMBERED = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token from a file with a base64 token and its rank in every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@dataclass
class PairTable:
    """Hash table from two token ids to the id of the joined token."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> PairTable:
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        slots = 1 << max(4, (2 * len(pairs)).bit_length())
        table = cls(np.full(slots, -1, np.int64), np.full(slots, NONE))
        if pairs:
            keys, values = np.array(pairs, np.int64).T
            at = table.slot(keys)
            while len(keys):
                free = np.flatnonzero(table.keys[at] == -1)
                table.keys[at[free]], table.values[at[free]] = keys[free], values[free]
                left = table.keys[at] != keys
                keys, values, at = keys[left], values[left], (at[left] + 1) % slots
        return table

    def slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(33)) % np.uint64(len(self.keys))).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the joined tokens; NONE where two do not join or one is padding (-1)."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        out = np.full(keys.shape, NONE)
        todo = np.flatnonzero((left >= 0) & (right >= 0))
        keys = keys.ravel()[todo]
        at, flat = self.slot(keys), out.ravel()
        while len(todo):
            held = self.keys[at]
            flat[todo[held == keys]] = self.values[at[held == keys]]
            on = (held != keys) & (held != -1)
            todo, keys, at = todo[on], keys[on], (at[on] + 1) % len(self.keys)
        return flat.reshape(out.shape)


def merge_rows(rows: np.ndarray, table: PairTable) -> list[np.ndarray]:
    """Token ids of each row of byte tokens (padded with -1) after all merges."""
    out: list[np.ndarray] = [rows[:0]] * len(rows)
    index, columns = np.arange(len(rows)), np.arange(rows.shape[1])
    ranks = np.full(rows.shape, NONE)
    ranks[:, :-1] = table.find(rows[:, :-1], rows[:, 1:])
    while len(rows):
        at = ranks.argmin(axis=1)
        best = ranks[np.arange(len(rows)), at]
        for i in np.flatnonzero(best == NONE):
            out[index[i]] = rows[i][rows[i] >= 0]
        on = best != NONE
        rows, ranks, index, at, best = rows[on], ranks[on], index[on], at[on], best[on]
        if not len(rows):
            break
        line = np.arange(len(rows))
        for matrix, blank in ((rows, -1), (ranks, NONE)):
            moved = np.concatenate([matrix[:, 1:], np.full((len(rows), 1), blank)], axis=1)
            np.copyto(matrix, moved, where=columns > at[:, None])
        rows[line, at] = best
        after = np.where(at + 1 < len(columns), rows[line, np.minimum(at + 1, len(columns) - 1)], -1)
        ranks[line, at] = table.find(best, after)
        has = at > 0
        ranks[line[has], at[has] - 1] = table.find(rows[line[has], at[has] - 1], best[has])
    return out


def merge_long(tokens: np.ndarray, table: PairTable) -> np.ndarray:
    """As ``merge_rows`` for one long row: a queue of pairs by rank and place."""
    pairs = dict(zip(table.keys.tolist(), table.values.tolist()))
    ids, n = tokens.tolist(), len(tokens)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    queue = [(pairs[k], i, k) for i in range(n - 1) if (k := ids[i] << 32 | ids[i + 1]) in pairs]
    heapq.heapify(queue)
    while queue:
        merged, i, key = heapq.heappop(queue)
        j = after[i]
        if ids[i] < 0 or j >= n or ids[i] << 32 | ids[j] != key:
            continue
        ids[i], ids[j], after[i] = merged, -1, after[j]
        if after[i] < n:
            before[after[i]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] < n and (k := ids[left] << 32 | ids[after[left]]) in pairs:
                heapq.heappush(queue, (pairs[k], left, k))
    return np.array([x for x in ids if x >= 0])


class ByteBpe:
    """Encoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern)
        self.table = PairTable.of(ranks)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Encodes new pieces, those of like length together."""
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if (rank := self.ranks.get(raw)) is not None:
                self.known[piece] = rank.to_bytes(4, "little")
            elif len(raw) > LONGEST_ROW:
                ids = merge_long(self.bytes[np.frombuffer(raw, np.uint8)], self.table)
                self.known[piece] = ids.astype("<u4").tobytes()
            else:
                buckets.setdefault((len(raw) + 3) // 4 * 4, []).append((piece, raw))
        for width, bucket in buckets.items():
            most = max(1, 1_000_000 // width)
            for start in range(0, len(bucket), most):
                part = bucket[start:start + most]
                flat = np.frombuffer(b"".join(raw.ljust(width, b"\0") for _, raw in part), np.uint8)
                rows = self.bytes[flat].reshape(len(part), width)
                rows[np.arange(width) >= np.array([len(raw) for _, raw in part])[:, None]] = -1
                for (piece, _), ids in zip(part, merge_rows(rows, self.table)):
                    self.known[piece] = ids.astype("<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.split.findall(t or "") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn({p for pieces in split for p in pieces} - self.known.keys())
        return [b"".join([self.known[p] for p in pieces]) for pieces in split]


# Texts encoded together: enough for large matrices, few enough to bound memory.
TOGETHER = 256


def encoder(spark: SparkSession, ranks: dict[bytes, int], pattern: str = PATTERN):
    """Two column functions: text to ids (binary, 4 bytes each), and ids to the text's bytes.

    A null text reads as an empty one.  The ranks are one vocabulary, sent once to each
    executor.
    """
    sent = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = ByteBpe(sent.value, pattern)
        for batch in texts:
            values = batch.tolist()
            yield pd.Series([ids for i in range(0, len(values), TOGETHER)
                             for ids in bpe.encode(values[i:i + TOGETHER])], dtype=object)

    @F.pandas_udf("binary")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = {rank: token for token, rank in sent.value.items()}
        for batch in ids:
            yield pd.Series([b"".join(map(tokens.__getitem__, np.frombuffer(x, "<u4").tolist()))
                             for x in batch], dtype=object)

    return encode, decode


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("bigint")

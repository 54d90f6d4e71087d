"""The durable hashtag store: all-time totals per (hashtag, lang), updated in batches.

The store is a set of parts, each a folder of its own: the totals it was created with, one part
for every applied batch, and parts that others were folded into.  Counters of all live parts
add up.  A key's post ids lie in segments, one for each range of ids, so a batch writes only
new segments and no row holds a popular tag's whole list; segments are joined when the list is
asked for, as the original list followed by all new ids in ascending order::

    parts/   hashtag, lang, counter, id_range, post_ids; keyed by part name
    folds/   the parts that each fold replaced
    _owner/  the streaming checkpoint the store belongs to, if any

Both folders are append-only (see :mod:`feedpulse.sources.versioned`).  A batch is a part under
its own name, so one that is retried or replayed counts once, also after it was folded.  Live
parts are looked up before any totals are read, and only their folders are opened.

:meth:`HashtagStore.fold` merges parts of like age: eight batches into one part, eight of these
into one of the next level.  Every total is thus rewritten only once a level, and the original
totals not at all.  :meth:`HashtagStore.compact` folds everything into one snapshot.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators.hashtags import (hashtag_occurrences, id_segments, joined_segments,
                                          merged_segments)
from feedpulse.operators.joins import small_side
from feedpulse.schemas import HASHTAG_TOTALS_SCHEMA
from feedpulse.sources.ownership import bind_checkpoint
from feedpulse.sources.versioned import VersionedFolder

_SEGMENTS = "hashtag string, lang string, counter bigint, id_range bigint, post_ids array<bigint>"
_BASE = "base"
# Parts that folding made; they count only once their fold is recorded.
_FOLDED = re.compile(r"(?:fold-(\d+)-.*|snapshot-(\d+))")
FOLD_EVERY = 8


def batch_fingerprint(posts: DataFrame) -> str:
    """Order-independent content fingerprint of a batch of posts (row count + hash sum)."""
    row_hash = F.xxhash64(*[F.col(c) for c in posts.columns]).cast("decimal(38,0)")
    n, total = posts.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_hash), F.lit(0))).first()
    return f"posts-{n}-{int(total) & ((1 << 64) - 1):016x}"


class HashtagStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._parts = VersionedFolder(spark, f"{self.path}/parts", _SEGMENTS, "part", "string")
        self._folds = VersionedFolder(spark, f"{self.path}/folds", "part string", "fold", "string")

    def exists(self) -> bool:
        return self._parts.commits() is not None

    def create(self, initial: DataFrame | None = None) -> "HashtagStore":
        """Write the starting totals; refuses to write over an existing store."""
        if self.exists():
            raise FileExistsError(f"{self.path} holds a store already")
        rows = initial if initial is not None else self.spark.createDataFrame([], HASHTAG_TOTALS_SCHEMA)
        # Ids of no range come first, in the order they have.
        self._parts.write(rows.select("hashtag", "lang", "counter", F.lit(None).cast("bigint").alias("id_range"),
                                      "post_ids"), _BASE)
        return self

    def apply_posts(self, posts: DataFrame, batch: str | None = None) -> str:
        """Upsert a batch of posts; the same batch applied twice changes the store once."""
        batch = batch or batch_fingerprint(posts)
        if batch == _BASE or _FOLDED.fullmatch(batch):
            raise ValueError(f"{batch!r} names a part that the store makes itself")
        self._parts.write(id_segments(hashtag_occurrences(posts), ["hashtag", "lang"]), batch)
        return batch

    def live_parts(self) -> dict[str, str]:
        """Folders of the parts that make up the store now, by part name.

        Nothing is deleted, so the result names this state of the store for good.
        """
        # Folds are listed first: one that ends in between is then not seen at all.
        folds, commits = self._folds.read(), self._parts.commits()
        if commits is None:
            return {}
        newest = commits.groupBy("part").agg(F.max("attempt").alias("attempt"))
        if folds is None:
            live = newest.where(~F.col("part").rlike(f"^{_FOLDED.pattern}$"))
        else:
            recorded = folds.select(F.col("fold").alias("part")).distinct().withColumn("recorded", F.lit(True))
            live = newest.join(folds.select("part").distinct(), "part", "left_anti") \
                .join(recorded, "part", "left") \
                .where(F.col("recorded") | ~F.col("part").rlike(f"^{_FOLDED.pattern}$"))
        return {r["part"]: f"part={r['part']}/attempt={r['attempt']}" for r in live.collect()}

    def pinned_parts(self, record: str) -> dict[str, str]:
        """The live parts as they were when the folder ``record`` was first asked for.

        A job that reads the store and is restarted later thus goes on with the same totals.
        """
        folder = VersionedFolder(self.spark, record, "name string, folder string", "pin", "int")
        if folder.commits() is None:
            folder.write(self.spark.createDataFrame(list(self.live_parts().items()), "name string, folder string"), 0)
        return {r["name"]: r["folder"] for r in folder.read().collect()}

    def _rows(self, parts: dict[str, str]) -> DataFrame:
        folders = [f"{self._parts.path}/data/{folder}" for folder in parts.values()]
        return self.spark.read.schema(_SEGMENTS).parquet(*folders) if folders \
            else self.spark.createDataFrame([], _SEGMENTS)

    def _fold(self, parts: dict[str, str], name: str) -> None:
        self._parts.write(merged_segments(self._rows(parts), ["hashtag", "lang"]), name)
        self._folds.write(self.spark.createDataFrame([(p,) for p in parts], "part string"), name)

    def fold(self, every: int = FOLD_EVERY) -> None:
        """Merge the parts of each level that has ``every`` (2 at least) into one of the next level."""
        levels: dict[int, dict[str, str]] = defaultdict(dict)
        for part, folder in self.live_parts().items():
            made = _FOLDED.fullmatch(part)
            if part != _BASE and not (made and made[2]):
                levels[int(made[1]) if made else 0][part] = folder
        full = {level: parts for level, parts in levels.items() if len(parts) >= every}
        for level, parts in full.items():
            self._fold(parts, f"fold-{level + 1}-{uuid.uuid4().hex}")
        if full:  # the next level may be full now
            self.fold(every)

    def compact(self) -> int:
        """Fold every live part into one snapshot; returns the snapshot's number.

        Batches applied meanwhile stay apart from it.  If this stops half-way, the store reads
        as before.
        """
        parts = self.live_parts()
        number = 1 + max((int(made[2]) for p in parts if (made := _FOLDED.fullmatch(p)) and made[2]), default=0)
        self._fold(parts, f"snapshot-{number}")
        return number

    def counters(self, parts: dict[str, str] | None = None) -> DataFrame:
        """``hashtag, lang, counter``: the cheap read used by rankings.

        ``parts``, from :meth:`live_parts`, reads the store as it stood then.
        """
        rows = self._rows(self.live_parts() if parts is None else parts)
        return rows.groupBy("hashtag", "lang").agg(F.sum("counter").alias("counter"))

    def post_ids(self, keys: DataFrame) -> DataFrame:
        """``hashtag, lang, post_id``: one row per use of the few given (hashtag, lang) keys."""
        return self._rows(self.live_parts()).join(small_side(keys), ["hashtag", "lang"], "left_semi") \
            .select("hashtag", "lang", F.explode("post_ids").alias("post_id"))

    def read(self) -> DataFrame:
        """The full store: ``hashtag, lang, counter, post_ids``."""
        keys = ["hashtag", "lang"]
        return joined_segments(merged_segments(self._rows(self.live_parts()), keys), keys)

    def bind_checkpoint(self, checkpoint: str) -> None:
        """Tie the store to one streaming checkpoint; refuse any other."""
        commits = self._parts.commits()
        fed = commits is not None and not commits.where(F.col("part").startswith("stream-")).isEmpty()
        bind_checkpoint(self.spark, self.path, checkpoint, fed)

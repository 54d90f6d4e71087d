"""Windowed results kept outside Spark's state store, safe for late rows and retries.

Each micro-batch writes its *partials* (per-pane counts, or per-window candidate
rows) as version ``v`` of an append-only folder; a retried batch writes a new attempt
of the same version, which readers take instead of the earlier one, so a replayed
batch is applied once and nothing is deleted.  A window is *closed* once the
event-time watermark (largest pane seen minus the allowed delay) passes its end; its
result is then computed from the partials of every version so far and written as
version ``v`` of the results.  A row arriving after its window closed is still
counted: the window's result is computed again under the newer version, and readers
take the newest version of every window.  No row is dropped for being late.

``drain`` closes every remaining window at the end of a bounded replay.

A batch's work depends on its own panes: their windows say which stored partials can matter,
and only these ranges of panes are read.  ``compact`` folds the partials and progress of committed versions into one snapshot,
so each batch reads one snapshot plus the versions after it instead of one folder
per batch ever applied.

Versions: batch ``b`` writes ``2b + 2``; a drain after batch ``b`` writes ``2b + 3``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.windows import pane_ms, spans_around, window_starts_of_pane
from feedpulse.operators.joins import BROADCAST_MAX_ROWS
from feedpulse.sources.versioned import VersionedFolder

Finisher = Callable[[DataFrame], DataFrame]

_NEVER = -(1 << 62)
_FOREVER = 1 << 62

DAY_MS = 86_400_000


def batch_version(batch_id: int) -> int:
    return 2 * batch_id + 2


class WindowStore:
    """Partials and per-window results of one streaming query.

    ``partial_schema`` must contain ``_pane`` (bigint, pane start in ms).
    ``finish`` turns partials already expanded to ``window_start_ms`` (restricted to
    the windows being emitted) into result rows that carry ``window_start_ms``.
    ``combine`` merges partial rows into fewer equivalent ones (for compaction).
    ``unit_cols`` identify one result unit (a window, or a window within a group).
    """

    def __init__(self, spark: SparkSession, path: str, size_ms: int, slide_ms: int,
                 delay_ms: int, partial_schema: str, finish: Finisher,
                 unit_cols: Sequence[str] = ("window_start_ms",),
                 combine: Finisher | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.size_ms, self.slide_ms, self.delay_ms = size_ms, slide_ms, delay_ms
        self.pane = pane_ms(size_ms, slide_ms)
        self.partial_schema = partial_schema
        self.finish = finish
        self.unit_cols = list(unit_cols)
        self.combine = combine
        self._partials_dir = self._folder("partials", partial_schema, "version", by_day=True)
        self._progress_dir = self._folder("progress", "max_pane bigint", "version")
        self._snapshot_dir = self._folder("snapshot", partial_schema, "upto", by_day=True)
        self._snapshot_progress = self._folder("snapshot-progress", "max_pane bigint", "upto")
        self._snapshot: int | None | bool = False  # False: not looked up yet
        # (version, largest pane up to it) of the last batch this object applied
        self._running: tuple[int, int | None] | None = None

    def _folder(self, name: str, schema: str, key: str, by_day: bool = False) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/{name}", schema, key, "bigint",
                               partition_by=["_day"] if by_day else [],
                               partition_schema="_day bigint" if by_day else "")

    # -- storage -----------------------------------------------------------------
    def _snapshot_upto(self) -> int | None:
        """Newest version folded into a snapshot, or None."""
        if self._snapshot is False:
            keys = self._snapshot_progress.keys()
            self._snapshot = None if keys is None else keys.agg(F.max("upto")).first()[0]
        return self._snapshot

    def _write_partials(self, folder: VersionedFolder, partials: DataFrame, value: int) -> None:
        day = F.floor(F.col("_pane") / F.lit(DAY_MS)).cast("bigint")
        folder.write(partials.withColumn("_day", day), value)

    def _partials(self, upto: int, spans: list[tuple[int, int]] | None = None) -> DataFrame:
        """Partials of every version up to ``upto`` (only panes in ``spans``, if given)."""
        wanted = None
        if spans is not None:
            # Days prune folders, panes prune row groups.
            wanted = reduce(or_, [F.col("_day").between(a // DAY_MS, b // DAY_MS) & F.col("_pane").between(a, b)
                                  for a, b in spans], F.lit(False))
        snap = self._snapshot_upto()
        if snap is None or upto < snap:
            rows = self._partials_dir.read(F.col("version") <= upto, wanted)
        else:
            folded = self._snapshot_dir.read(F.col("upto") == snap, wanted) \
                .withColumnRenamed("upto", "version")
            recent = self._partials_dir.read(F.col("version").between(snap + 1, upto), wanted)
            rows = folded.unionByName(recent)
        return rows.drop("_day")

    def _progress(self) -> DataFrame | None:
        """Largest pane seen, one row per applied version; None before the first batch."""
        rows = self._progress_dir.read()
        snap = self._snapshot_upto()
        if rows is None or snap is None:
            return rows
        folded = self._snapshot_progress.read(F.col("upto") == snap) \
            .withColumnRenamed("upto", "version")
        return folded.unionByName(rows.where(F.col("version") > snap))

    def compact(self, upto: int) -> None:
        """Fold partials and progress of versions up to ``upto`` into one snapshot.

        Only versions whose batches are committed may be folded: a batch that is
        retried after its version was folded would otherwise be counted twice.
        """
        if self.combine is None:
            raise ValueError("this store has no way to combine partials")
        progress = self._progress()
        if progress is None:
            return
        combined = self.combine(self._partials(upto).drop("version"))
        self._write_partials(self._snapshot_dir, combined, upto)
        self._snapshot_progress.write(
            progress.where(F.col("version") <= upto).agg(F.max("max_pane").alias("max_pane")), upto)
        self._snapshot = upto

    # -- windows -----------------------------------------------------------------
    def _mark(self, max_pane: int | None) -> int:
        """Event-time watermark: end of the largest pane seen, less the allowed delay."""
        return _NEVER if max_pane is None else max_pane + self.pane - self.delay_ms

    def _expand(self, partials: DataFrame) -> DataFrame:
        starts = window_starts_of_pane(F.col("_pane"), self.pane, self.size_ms, self.slide_ms)
        return partials.withColumn("window_start_ms", F.explode(starts))

    def _emit(self, version: int, panes: list[int] | None, prev_mark: int, mark: int) -> DataFrame:
        """Results of windows closed by ``mark`` that closed just now or got new rows.

        ``panes`` lists the panes of this version (None when draining).
        """
        end = F.col("window_start_ms") + F.lit(self.size_ms).cast("bigint")
        just_closed = (end <= F.lit(mark)) & (end > F.lit(prev_mark))
        first = prev_mark - self.size_ms + 1  # earliest pane of a window that ends after prev_mark
        if panes is None:
            return self.finish(self._expand(self._partials(version, [(first, _FOREVER)]).drop("version"))
                               .where(just_closed))
        # Rows of a pane that ends after prev_mark only fall in windows that were still open.
        late = [p for p in panes if p + self.pane <= prev_mark]
        spans = spans_around(late, self.size_ms - self.pane)
        if mark > prev_mark:
            spans.append((first, mark - self.pane))
        rows = self._expand(self._partials(version, spans).drop("version"))
        if not late:
            return self.finish(rows.where(just_closed))
        late_panes = self.spark.range(1, numPartitions=1).select(
            F.explode(F.from_json(F.lit(str(late)), "array<bigint>")).alias("_pane"))
        again = self._expand(late_panes).select("window_start_ms", F.lit(True).alias("_again")).distinct()
        if len(late) <= BROADCAST_MAX_ROWS * self.slide_ms // self.size_ms:
            again = F.broadcast(again)
        return self.finish(rows.join(again, "window_start_ms", "left")
                           .where(just_closed | (F.col("_again") & (end <= F.lit(mark)))).drop("_again"))

    def _results_folder(self, schema: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/results", schema, "version", "bigint")

    def _write_results(self, results: DataFrame, version: int) -> DataFrame:
        folder = self._results_folder(results.schema.simpleString()[len("struct<"):-1]
                                      .replace(":", " "))
        return self.spark.read.schema(results.schema).parquet(folder.write(results, version))

    def add_batch(self, partials: DataFrame, batch_id: int) -> DataFrame:
        """Apply one micro-batch; returns the results it emitted (as written)."""
        version = batch_version(batch_id)
        written = Observation()
        self._write_partials(self._partials_dir, partials.observe(written, F.collect_set("_pane").alias("panes")),
                             version)
        panes = written.get["panes"]
        if self._running is not None and self._running[0] < version:
            before = self._running[1]
        else:  # first batch of this process, or a retried one: look it up
            progress = self._progress()
            before = (None if progress is None else
                      progress.where(F.col("version") < version).agg(F.max("max_pane")).first()[0])
        current = max([*panes, *([] if before is None else [before])], default=None)
        self._progress_dir.write(self.spark.range(1, numPartitions=1).select(
            F.lit(current).cast("bigint").alias("max_pane")), version)
        self._running = (version, current)
        emitted = self._emit(version, panes, self._mark(before), self._mark(current))
        return self._write_results(emitted, version)

    def drain(self) -> DataFrame | None:
        """Close every window still open (end of a bounded replay)."""
        progress = self._progress()
        if progress is None:
            return None
        row = progress.agg(F.max("version").alias("last"), F.max("max_pane").alias("top")).first()
        emitted = self._emit(row["last"], None, self._mark(row["top"]), _FOREVER)
        return self._write_results(emitted, row["last"] + 1)

    def results(self) -> DataFrame:
        """The newest result of every unit."""
        commits = self._results_folder("x bigint").commits()
        if commits is None:
            raise RuntimeError(f"{self.path} holds no results yet")
        rows = self.spark.read.parquet(f"{self.path}/results/data")
        newest_attempt = commits.groupBy("version").agg(F.max("attempt").alias("attempt"))
        rows = rows.join(newest_attempt, ["version", "attempt"], "left_semi").drop("attempt")
        newest = F.max("version").over(Window.partitionBy(*self.unit_cols))
        return (rows.withColumn("_newest", newest).where(F.col("version") == F.col("_newest"))
                .drop("_newest", "version"))

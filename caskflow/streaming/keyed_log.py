"""A keyed table kept as a log of what each batch adds, with periodic compaction.

Every micro-batch writes its own figures per key, such as counts and earliest dates, into
``<root>/updates/batch=<id>``. The current table merges them key by key, so a batch needs
neither the earlier figures nor any streaming state. Writing a batch folder with overwrite
makes a replayed batch idempotent.

Compaction writes the current table as of batch ``n`` into ``<root>/snapshots/upto=<n>``. A
read then lists and scans only the newest complete snapshot and the update folders after it,
so read cost is bounded by the table size plus the recent batches, not by the whole history.
Older folders are left in place, so a reader that started before a compaction still sees a
complete log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.session import join_path
from caskflow.sources.storage import numbered_folders

BATCH = "batch"
UPTO = "upto"


class KeyedLog:
    """``merges`` has the aggregate that merges each figure of a key, such as sum or min."""

    def __init__(self, root: str, keys: list[str], merges: dict[str, Callable[[str], Column]],
                 compact_every: int | None = None):
        self.root = root
        self.keys = keys
        self.merges = merges
        self.compact_every = compact_every

    @property
    def updates(self) -> str:
        return join_path(self.root, "updates")

    @property
    def snapshots(self) -> str:
        return join_path(self.root, "snapshots")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Store a batch's figures per key, then compact when ``batch_id`` is due."""
        df.write.mode("overwrite").parquet(join_path(self.updates, f"{BATCH}={batch_id}"))
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(df.sparkSession, batch_id)

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the table as of batch ``upto`` as a snapshot (overwrite: a replay of the
        same batch writes the same snapshot)."""
        current = self._merged(self._log(spark, upto))
        current.write.mode("overwrite").parquet(join_path(self.snapshots, f"{UPTO}={upto}"))

    def read(self, spark: SparkSession) -> DataFrame:
        """The merged figures of every key."""
        return self._merged(self._log(spark))

    def _log(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """Snapshot rows plus update rows after it, up to ``upto``.

        Only the folders that are needed are handed to the reader, so neither listing nor
        scanning touches the batches a snapshot already holds."""
        snaps = {n: p for n, p in numbered_folders(spark, self.snapshots, UPTO, complete_only=True).items()
                 if upto is None or n < upto}
        base = max(snaps) if snaps else None
        newer = [p for n, p in sorted(numbered_folders(spark, self.updates, BATCH, complete_only=True).items())
                 if (base is None or n > base) and (upto is None or n <= upto)]
        parts = []
        if base is not None:
            parts.append(spark.read.parquet(snaps[base]))
        if newer or base is None:
            reader = spark.read.option("basePath", self.updates)
            parts.append((reader.parquet(*newer) if newer else reader.parquet(self.updates)).drop(BATCH))
        log = parts[0]
        for part in parts[1:]:
            log = log.unionByName(part)
        return log

    def _merged(self, log: DataFrame) -> DataFrame:
        """One row per key, in the types of the log, so that merging can go on."""
        types = dict(log.dtypes)
        return log.groupBy(*self.keys).agg(
            *[merge(name).cast(types[name]).alias(name) for name, merge in self.merges.items()])


def first_failed_rule(rules: list[tuple[str, object]]):
    """Name of the first rule whose condition is false, else null."""
    expr = None
    for name, ok in rules:
        cond = ~F.coalesce(ok, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr

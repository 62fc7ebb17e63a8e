"""Tables split into parts by a key, of which a new version rewrites only some.

A version ``v=<n>`` of a group of tables holds the parts that it changed, and a short list of
where the current parts of every table are: in this version or in an earlier one. A version
counts once it is committed, so readers always see parts that belong together, and a write
that stopped half-way leaves the earlier version in place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.session import join_path
from caskflow.sources import storage

PART = "part"
PLACES = "places"


def part_of(key: str, parts: int) -> Column:
    """The part that a key belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


class PartedTables:
    """The tables under ``root`` as of the newest committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.version = storage.latest_version(spark, root)
        self.places: dict[str, dict[int, str]] = {}
        if self.version is not None:
            for row in spark.read.json(join_path(self._folder(self.version), PLACES)).collect():
                self.places.setdefault(row["table"], {})[row[PART]] = row["path"]

    def _folder(self, version: int) -> str:
        return storage.version_path(self.root, version)

    def parts(self, table: str) -> set[int]:
        return set(self.places.get(table, {}))

    def read(self, table: str, parts: Iterable[int] | None = None) -> DataFrame | None:
        """The given parts of a table, or all; None if it has none of them."""
        places = self.places.get(table, {})
        paths = [join_path(self.root, places[part]) for part in sorted(places if parts is None else set(parts) & places.keys())]
        return self.spark.read.option("recursiveFileLookup", True).parquet(*paths) if paths else None

    def write(self, table: str, rows: DataFrame, version: int) -> None:
        """Write rows, which have a column ``part``, as the new content of their parts. The
        parts are current for this object at once, for others after ``commit``."""
        name = join_path(f"{storage.PREFIX}{version}", table)
        rows.repartition(PART).write.mode("overwrite").partitionBy(PART).parquet(join_path(self.root, name))
        written = storage.numbered_folders(self.spark, join_path(self.root, name), PART)
        self.places.setdefault(table, {}).update({part: join_path(name, f"{PART}={part}") for part in written})

    def commit(self, version: int) -> None:
        rows = [(table, part, path) for table, places in self.places.items() for part, path in sorted(places.items())]
        folder = self._folder(version)
        self.spark.createDataFrame(rows, f"table string, {PART} int, path string").coalesce(1).write.mode("overwrite").json(
            join_path(folder, PLACES))
        storage.touch(self.spark, join_path(folder, storage.COMMITTED))
        self.version = version

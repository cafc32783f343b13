"""A stored table with one row per key, kept current by upserts that survive a crash.

An upsert adds a segment of changed rows and lists it in the table's next
version (see :mod:`workforce.sources.versions`); nothing stored is touched. A
job that stops before the version is recorded leaves the table as it was, and
its restart writes the same rows again. Readers take each key's row from the newest segment that has it.
Now and then the newest segments are merged into one: those about as large as all newer
ones together, so that a row is rewritten a few times in all and the large old
segments seldom.

In a :class:`SummedTable` an upsert adds to the row of its key instead of replacing it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.sources.versions import VersionedTables

#: Segments from which on the newest are merged.
MAX_SEGMENTS = 8


class KeyedTable:
    """Rows unique by ``keys`` (never null) below ``root``. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], name: str = "rows"):
        self.spark, self.keys, self.name = spark, list(keys), name
        self.versions = VersionedTables(spark, root)

    def _numbered(self, folders: Sequence[str]) -> DataFrame:
        parts = [self.spark.read.parquet(f).withColumn("_segment", F.lit(i)) for i, f in enumerate(folders)]
        return reduce(DataFrame.unionByName, parts)

    def _merged(self, folders: Sequence[str]) -> DataFrame:
        """Each key's row from the last of ``folders`` that has it; the first, usually large, is only filtered."""
        oldest = self.spark.read.parquet(folders[0])
        if len(folders) == 1:
            return oldest
        rows = self._numbered(folders[1:])
        values = [c for c in oldest.columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_segment").alias("_row"))
        newest = newest.select(*self.keys, *[F.col("_row")[c].alias(c) for c in values]).select(*oldest.columns)
        return oldest.join(newest.select(*self.keys), self.keys, "left_anti").unionByName(newest)

    def read(self) -> DataFrame | None:
        """The current row of every key, or None before the first upsert."""
        folders = self.versions.current().get(self.name)
        return self._merged(folders) if folders else None

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, or replace those with the same keys. ``rows`` hold each key once and all columns."""
        self.versions.commit(append={self.name: rows})
        if len(self.versions.current()[self.name]) > MAX_SEGMENTS:
            self.merge_newest()

    def merge_newest(self) -> None:
        """Merge the newest segments into one, from the last back to the first that is larger than twice all after it."""
        folders = self.versions.current()[self.name]
        sizes = dict(self._numbered(folders).groupBy("_segment").count().collect())
        start = len(folders) - 1
        total = sizes.get(start, 0)
        while start and (start == len(folders) - 1 or sizes.get(start - 1, 0) <= 2 * total):
            start -= 1
            total += sizes.get(start, 0)
        self.versions.commit(replace={self.name: (folders[:start], self._merged(folders[start:]))})


class SummedTable(KeyedTable):
    """Sums by ``keys``: an upsert adds its numbers to those that a key has, or inserts the key.

    Every upsert names the ``sources`` rows that it counted, which are recorded in
    the same commit. A writer that leaves out what :meth:`uncounted` leaves out
    counts each source row once, also when it stopped and repeats its last upsert.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], source_keys: Sequence[str]):
        super().__init__(spark, root, keys)
        self.source_keys = list(source_keys)
        self.counted = KeyLog(spark, root, source_keys, "counted")

    def _merged(self, folders: Sequence[str]) -> DataFrame:
        rows = self.spark.read.parquet(*folders)
        if len(folders) == 1:
            return rows
        return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in self.keys])

    def uncounted(self, sources: DataFrame) -> DataFrame:
        """The rows of ``sources`` whose keys no upsert has counted yet.

        Only counted rows with the same first key (such as the file that a line is from) are compared.
        """
        counted = self.counted.read()
        if counted is None:
            return sources
        group = self.source_keys[0]
        groups = sources.select(F.col(group).alias("_group")).distinct()
        again = counted.join(groups, F.col(group).eqNullSafe(F.col("_group")), "left_semi")
        if again.isEmpty():
            return sources
        again = again.select(*[F.col(c).alias(f"_{c}") for c in self.source_keys])
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in self.source_keys])
        return sources.join(again, same, "left_anti")

    def add(self, rows: DataFrame, sources: DataFrame) -> None:
        """Add ``rows``, which hold each key once and all columns, and record that ``sources`` are counted."""
        self.versions.commit(append={self.name: rows, self.counted.name: sources.select(*self.source_keys)})
        folders = self.versions.current()
        for table in (self, self.counted):
            if len(folders[table.name]) > MAX_SEGMENTS:
                table.merge_newest()


class KeyLog(KeyedTable):
    """Keys alone, as they came: merging segments only joins their files, and a key may be listed again."""

    def _merged(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(*folders)

"""Versioned Parquet tables for jobs that change tables without a table format.

Plain Parquet has no transactions, so a job never changes files in place. Each
commit writes the changed tables to fresh folders and then appends one small
record per table to ``<root>/_versions``: (version, table, folders). Readers
take the highest committed version, so a job that stops half-way leaves only
unreferenced folders behind and its restart starts again from the last commit.

A table is a list of folders. Appending rows (the ratings log) adds a folder
to the list; rewriting a table replaces the list with one new folder;
unchanged tables keep their folders. Assumes one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.sources.tables import read_parquet_or_none

VERSIONS = "_versions"


class VersionedTables:
    """The committed versions of a set of tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _latest(self) -> tuple[int, dict[str, list[str]]]:
        """The latest committed version (0 before the first commit) and the folders of its tables."""
        rec = read_parquet_or_none(self.spark, f"{self.root}/{VERSIONS}")
        if rec is None:
            return 0, {}
        # Every commit records all tables, so the newest record of each belongs to the latest version.
        rows = rec.groupBy("table").agg(F.max("version").alias("version"), F.max_by("folders", "version").alias("folders")).collect()
        return max((r["version"] for r in rows), default=0), {r["table"]: list(r["folders"]) for r in rows}

    def latest_version(self) -> int:
        return self._latest()[0]

    def current(self) -> dict[str, list[str]]:
        """Table name -> folders of the latest committed version (empty before the first commit)."""
        return self._latest()[1]

    def read(self, name: str, initial: DataFrame | None = None) -> DataFrame | None:
        """The table's latest committed rows, or ``initial`` before the table was first committed."""
        folders = self.current().get(name)
        if folders is None:
            return initial
        return self.spark.read.parquet(*folders)

    def commit(
        self,
        rewrite: dict[str, DataFrame] | None = None,
        append: dict[str, DataFrame] | None = None,
        initial: dict[str, list[str]] | None = None,
        replace: dict[str, tuple[list[str], DataFrame]] | None = None,
    ) -> int:
        """Write ``rewrite`` tables whole and ``append`` tables as new segments, then record the version.

        ``replace`` gives the segments (folders or files) of a table that stay, and the rows that take the place of the others.
        ``initial`` gives the folders of tables not yet committed here (their
        source location), so that an append can extend them.
        """
        latest, current = self._latest()
        tables, version = {**(initial or {}), **current}, latest + 1
        tag = f"v{version:06d}-{uuid.uuid4().hex[:12]}"
        for name, df in (rewrite or {}).items():
            path = f"{self.root}/{tag}/{name}"
            df.write.mode("errorifexists").parquet(path)
            tables[name] = [path]
        for name, (kept, df) in (replace or {}).items():
            path = f"{self.root}/{tag}/{name}"
            df.write.mode("errorifexists").parquet(path)
            tables[name] = [*kept, path]
        for name, df in (append or {}).items():
            path = f"{self.root}/{tag}/{name}"
            df.write.mode("errorifexists").parquet(path)
            tables[name] = [*tables.get(name, []), path]
        self._record(version, tables)
        return version

    def _record(self, version: int, tables: dict[str, list[str]]) -> None:
        """List the folders of all tables; with this one file the version becomes visible."""
        now = dt.datetime.now().replace(microsecond=0)
        record = self.spark.createDataFrame(
            [(version, name, folders, now) for name, folders in sorted(tables.items())],
            "version long, table string, folders array<string>, committed_at timestamp_ntz",
        )
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/{VERSIONS}")

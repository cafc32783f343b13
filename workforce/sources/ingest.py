"""Typed ingest of workbook lines and spell rows, with a quarantine for unusable rows.

Absence lines land in a typed table partitioned by ``year_month``; lines that
fail a check go to a quarantine with the first failing reason. Both are
written by one job into one folder, told apart by a ``kind`` partition, so a
load reads and shuffles its input once and caches nothing. Loads are
idempotent by source file: a commit log (``_commits``) lists every source file
whose lines were written, and a load skips files already listed. Each load
writes its files under a ``load_id`` sub-partition and records the commit only
after both writes finish, and readers keep committed loads only, so a load that
stops half-way leaves nothing visible and its restart loads those files again.

A file that is issued anew replaces all lines it delivered before: its commit says
so, and readers keep only the loads of a file from its last replacement on.

Spell rows are never dropped: a row whose dates cannot be read keeps its other
columns, gets ``date_ok = false`` and is also copied to the quarantine.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions import parse_day, parse_instant, parse_number, text_present_but_invalid, year_month
from workforce.operators.absence import check_required_columns
from workforce.operators.turnover import typed_spells
from workforce.schemas import ABSENCE_LINE_KEY
from workforce.sources.tables import read_parquet_or_none, spread_narrow_input, tasks_for

#: Rows of a month that are written together.
ROWS_PER_PART = 250_000

ABSENCE_TYPED_COLUMNS = [
    "source_file",
    "sheet_row",
    "work_date",
    "badge",
    "name",
    "code",
    "section",
    "event",
    "absent_hours",
    "base_hours",
    "year_month",
]
QUARANTINE_COLUMNS = ["source_file", "sheet_row", "reason", "raw_work_date", "raw_absent_hours", "raw_base_hours"]


def absence_failure(work_date: Column, raw_absent: Column, absent: Column, raw_base: Column, base: Column) -> Column:
    """First failing check of a line, or null: bad_date, missing_key, bad_absent_hours, bad_base_hours."""
    missing_key = F.col("badge").isNull() | F.col("name").isNull() | F.col("section").isNull()
    return (
        F.when(work_date.isNull(), F.lit("bad_date"))
        .when(missing_key, F.lit("missing_key"))
        .when(text_present_but_invalid(raw_absent, absent), F.lit("bad_absent_hours"))
        .when(text_present_but_invalid(raw_base, base), F.lit("bad_base_hours"))
    )


def judged_lines(events: DataFrame) -> DataFrame:
    """Every row typed, with ``reason`` and its raw texts (null when the line is clean). No de-duplication."""
    day = parse_day("work_date")
    absent = parse_number("absent_hours")
    base = parse_number("base_hours")
    reason = absence_failure(day, F.col("absent_hours"), absent, F.col("base_hours"), base)
    return events.select(
        "source_file",
        "sheet_row",
        day.alias("work_date"),
        "badge",
        "name",
        "code",
        "section",
        "event",
        absent.alias("absent_hours"),
        base.alias("base_hours"),
        year_month(day).alias("year_month"),
        reason.alias("reason"),
        *[F.when(reason.isNotNull(), F.col(c)).alias(f"raw_{c}") for c in ("work_date", "absent_hours", "base_hours")],
    )


def checked_lines(events: DataFrame, for_write: bool = False) -> DataFrame:
    """The :func:`judged_lines`, each (source_file, sheet_row) once.

    With ``for_write``, each month is cut into parts of about ``ROWS_PER_PART``
    rows and a part reaches the writer in one task, so that a month has few
    files while a large one is still spread over many tasks. Copies of a line fall
    into the same part: the de-duplication then needs no further shuffle. The rows of each
    month are counted first, from the dates alone.
    Otherwise a hash shuffle on the line key is enough.
    """
    if not for_write:
        return judged_lines(spread_narrow_input(events, ABSENCE_LINE_KEY)).dropDuplicates(list(ABSENCE_LINE_KEY))
    cores = events.sparkSession.sparkContext.defaultParallelism
    typed = judged_lines(spread_narrow_input(events, ABSENCE_LINE_KEY, tasks=cores))
    months = events.groupBy(year_month(parse_day("work_date")).alias("_month")).count()  # one row per calendar month
    parts = F.broadcast(months.select("_month", F.ceil(F.col("count") / ROWS_PER_PART).alias("_parts")))
    cut = typed.join(parts, F.col("year_month").eqNullSafe(F.col("_month")))
    cut = cut.withColumn("_part", F.pmod(F.xxhash64(*ABSENCE_LINE_KEY), "_parts")).drop("_month", "_parts")
    key = ["year_month", "_part"]
    return cut.repartition(tasks_for(events, ROWS_PER_PART), *key).dropDuplicates([*key, *ABSENCE_LINE_KEY]).drop("_part")


def typed_absence(checked: DataFrame) -> DataFrame:
    """Lines kept in the typed table: readable day and keys (unreadable hours become null)."""
    return checked.where(F.col("reason").isNull() | F.col("reason").isin("bad_absent_hours", "bad_base_hours"))


def quarantined_absence(events: DataFrame) -> DataFrame:
    """Lines that fail a check, each once. Copies of a line fail alike, so only failing rows are shuffled."""
    failing = judged_lines(events).where(F.col("reason").isNotNull())
    return failing.select(*QUARANTINE_COLUMNS).dropDuplicates(list(ABSENCE_LINE_KEY))


def both_outputs(checked: DataFrame) -> DataFrame:
    """Typed and quarantine rows in one DataFrame, told apart by ``kind``, for a single-pass write.

    A kept line with unreadable hours yields both rows; the raw texts are kept
    only on quarantine rows.
    """
    typed = (F.col("reason").isNull() | F.col("reason").isin("bad_absent_hours", "bad_base_hours"))
    quarantined = F.col("reason").isNotNull()
    kinds = F.filter(
        F.array(F.when(typed, F.lit("typed")), F.when(quarantined, F.lit("quarantine"))), lambda k: k.isNotNull()
    )
    rows = checked.withColumn("kind", F.explode(kinds))
    keep_raw = F.col("kind") == "quarantine"
    return rows.select(
        *ABSENCE_TYPED_COLUMNS,
        F.when(keep_raw, F.col("reason")).alias("reason"),
        *[F.when(keep_raw, F.col(c)).alias(c) for c in ("raw_work_date", "raw_absent_hours", "raw_base_hours")],
        "kind",
    )


COMMITS = "source_file string, load_id string, committed_at timestamp_ntz, sequence long, replaces boolean, issue string"


class AbsenceStore:
    """Typed absence lines, quarantine and commit log below ``root``. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lines_path = f"{self.root}/lines"
        self.commits_path = f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        """One row per file and load: its place in the order of loads, whether it replaced the file, and which issue it was."""
        if read_parquet_or_none(self.spark, self.commits_path) is None:
            return self.spark.createDataFrame([], COMMITS)
        found = self.spark.read.schema(COMMITS).parquet(self.commits_path)
        return found.fillna({"sequence": 0, "replaces": False})

    def last_sequence(self) -> int:
        return self.commits().agg(F.max("sequence")).first()[0] or 0

    def _stored(self, kind: str) -> DataFrame | None:
        """Committed rows with ``current`` (not replaced since) and ``delivered`` (not itself a replacement)."""
        df = read_parquet_or_none(self.spark, self.lines_path)
        if df is None:
            return None
        commits = self.commits()
        last = commits.where("replaces").groupBy("source_file").agg(F.max("sequence").alias("_since"))
        loads = commits.join(last, "source_file", "left").groupBy("source_file", "load_id").agg(
            F.bool_or(F.coalesce(F.col("sequence") >= F.col("_since"), F.lit(True))).alias("current"),
            F.bool_or(~F.col("replaces")).alias("delivered"),
        )
        rows = df.where(F.col("kind") == kind).join(loads, ["source_file", "load_id"])
        return rows.withColumn("year_month", F.col("year_month").cast("string"))

    def all_lines(self) -> DataFrame | None:
        """Typed lines of every load, replaced ones included, with ``current`` and ``delivered``."""
        df = self._stored("typed")
        return None if df is None else df.select(*ABSENCE_TYPED_COLUMNS, "current", "delivered")

    def lines(self) -> DataFrame | None:
        """Typed lines of every file as last issued."""
        df = self._stored("typed")
        return None if df is None else df.where("current").select(*ABSENCE_TYPED_COLUMNS)

    def quarantine(self) -> DataFrame | None:
        df = self._stored("quarantine")
        return None if df is None else df.where("current").select(*QUARANTINE_COLUMNS)

    def _write(self, events: DataFrame) -> str:
        load_id = f"{dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        (
            both_outputs(checked_lines(events, for_write=True))
            .withColumn("load_id", F.lit(load_id))
            .write.mode("append")
            .partitionBy("kind", "year_month", "load_id")
            .parquet(self.lines_path)
        )
        return load_id

    def _commit(self, files: DataFrame, load_id: str, replaces: bool, issue: Column | None = None) -> None:
        """Make a load visible; the record of all its files is one file, so it appears whole or not at all."""
        stamp = dt.datetime.now().replace(microsecond=0)
        record = files.select(
            "source_file",
            F.lit(load_id).alias("load_id"),
            F.lit(stamp).cast("timestamp_ntz").alias("committed_at"),
            F.lit(self.last_sequence() + 1).cast("long").alias("sequence"),
            F.lit(replaces).alias("replaces"),
            (F.lit(None).cast("string") if issue is None else issue).alias("issue"),
        )
        record.coalesce(1).write.mode("append").parquet(self.commits_path)

    def load(self, events: DataFrame) -> str | None:
        """Load lines not yet committed, by file and row; returns the load id, or None if nothing was new.

        A file that arrives in parts is completed by later loads. Stored lines
        are read only for files that have been loaded before.
        """
        check_required_columns(events)
        known = self.commits().select("source_file").distinct()
        again = events.select("source_file").distinct().join(known, "source_file", "left_semi")
        pending = events
        if not again.isEmpty():
            stored = self.spark.read.parquet(self.lines_path).select(*ABSENCE_LINE_KEY, "load_id")
            loads = self.commits().select("load_id").distinct()
            loaded = stored.join(again, "source_file", "left_semi").join(loads, "load_id", "left_semi")
            pending = events.join(loaded.select(*ABSENCE_LINE_KEY).distinct(), list(ABSENCE_LINE_KEY), "left_anti")
        files = pending.select("source_file").distinct()
        if files.isEmpty():
            return None
        load_id = self._write(pending)
        self._commit(files, load_id, replaces=False)
        return load_id

    def replace_files(self, issues: DataFrame, lines: DataFrame) -> str | None:
        """Replace everything the files of ``issues`` (``source_file``, ``issue``) delivered before by their ``lines``.

        All files change in one commit; a file without lines ends up empty. Files whose current
        content is already that ``issue`` are left alone. Returns the load id, or None if nothing was new.
        """
        check_required_columns(lines)
        now = self.commits().groupBy("source_file").agg(F.max_by("issue", "sequence").alias("issue"))
        new = issues.join(now, ["source_file", "issue"], "left_anti")
        if new.isEmpty():
            return None
        load_id = self._write(lines.join(new.select("source_file"), "source_file", "left_semi"))
        self._commit(new, load_id, replaces=True, issue=F.col("issue"))
        return load_id


class SpellStore:
    """Typed spell rows and their quarantine below ``root``; loads are keyed by the files or the export they come from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_path = f"{self.root}/spells"
        self.quarantine_path = f"{self.root}/quarantine"
        self.commits_path = f"{self.root}/_commits"

    def _committed(self, path: str) -> DataFrame | None:
        df = read_parquet_or_none(self.spark, path)
        c = read_parquet_or_none(self.spark, self.commits_path)
        if df is None or c is None:
            return None
        return df.join(c.select("load_id").distinct(), "load_id", "left_semi").drop("load_id")

    def rows(self) -> DataFrame | None:
        return self._committed(self.rows_path)

    def quarantine(self) -> DataFrame | None:
        return self._committed(self.quarantine_path)

    def load(self, spells: DataFrame, export: str | None = None) -> str | None:
        """Load the rows of input files not yet committed; every row of a file is kept, repeats included.

        ``export`` names the delivery where rows don't come straight from files.
        """
        origin = F.lit(export) if export else F.input_file_name()
        pending = spells.withColumn("_origin", origin)
        committed = read_parquet_or_none(self.spark, self.commits_path)
        if committed is not None:
            pending = pending.join(committed.select(F.col("origin").alias("_origin")).distinct(), "_origin", "left_anti")
        origins = [r[0] for r in pending.select("_origin").distinct().collect()]  # one per input file
        if not origins:
            return None
        if "" in origins:
            raise ValueError("these rows don't come from files; name their export")
        pending = pending.drop("_origin")
        load_id = f"{dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        typed_spells(pending).withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy(
            "load_id"
        ).parquet(self.rows_path)
        spell_quarantine(pending).withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy(
            "load_id"
        ).parquet(self.quarantine_path)
        commit = self.spark.createDataFrame([(o, load_id) for o in origins], "origin string, load_id string")
        commit.coalesce(1).write.mode("append").parquet(self.commits_path)
        return load_id


def spell_quarantine(spells: DataFrame) -> DataFrame:
    """Raw spell rows whose present hire or exit text did not parse, with the first reason."""
    hired_bad = text_present_but_invalid("hired_at", parse_instant("hired_at"))
    exited_bad = text_present_but_invalid("exited_at", parse_instant("exited_at"))
    reason = F.when(hired_bad, F.lit("bad_hired_at")).when(exited_bad, F.lit("bad_exited_at"))
    return spells.select("*", reason.alias("reason")).where(F.col("reason").isNotNull())

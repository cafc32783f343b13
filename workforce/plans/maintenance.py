"""Skills maintenance jobs: role additions, change batches, removals, audit and current-level upkeep.

Each job reads the latest committed version of the skills tables kept below a
store folder (the source tables of ``data_dir`` before the first commit),
applies its requests and commits a new version (see
:class:`workforce.sources.versions.VersionedTables`). Applied batches are
recorded in a batch log, so a restart or rerun skips them and changes nothing.

The ``(spark, data_dir)`` functions run a job in a fresh folder below the
shared checkpoint root and return its result read back from storage.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.operators import maintenance as ops
from workforce.operators import skills as skills_ops
from workforce.session import materialize, new_run_dir
from workforce.schemas import TABLES
from workforce.sources import read_parquet_or_none, read_table, table_path
from workforce.sources.keyed import KeyedTable
from workforce.sources.versions import VersionedTables

SKILL_TABLES = ("job_roles", "staff", "skill_ratings")
BATCH_LOG = "batch_log"
HIGH_WATER = "id_high_water"
RATING_COLUMNS = ["rating_id", "employee_id", "role_id", "level", "rated_at"]
HIGH_WATER_COLUMNS = ("role_id", "employee_id", "rating_id")
BATCH_LOG_SCHEMA = "batch_id long, status string, reason string, employee_id long, ratings_added long"


@dataclass
class Change:
    """Tables a step rewrites or appends to, and what it reports."""

    rewrite: dict[str, DataFrame] = field(default_factory=dict)
    append: dict[str, DataFrame] = field(default_factory=dict)
    replace: dict[str, tuple[list[str], DataFrame]] = field(default_factory=dict)


class SkillsStore:
    """The skills tables of one store folder, starting from the tables of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = VersionedTables(spark, root)

    def source_folders(self) -> dict[str, list[str]]:
        return {name: [table_path(self.data_dir, name)] for name in SKILL_TABLES}

    def read(self, name: str) -> DataFrame:
        return self.tables.read(name, read_table(self.spark, self.data_dir, name))

    def applied_batches(self) -> DataFrame:
        log = self.tables.read(BATCH_LOG)
        return log if log is not None else self.spark.createDataFrame([], BATCH_LOG_SCHEMA)

    def request(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def high_water(self) -> dict[str, int]:
        """Highest role, employee and rating ids ever issued or seen by this store (0 before the first commit)."""
        marks = self.tables.read(HIGH_WATER)
        if marks is None:
            return {c: 0 for c in HIGH_WATER_COLUMNS}
        row = marks.agg(*[F.max(c).alias(c) for c in HIGH_WATER_COLUMNS]).first()
        return {c: int(row[c] or 0) for c in HIGH_WATER_COLUMNS}

    def commit(self, change: Change) -> int:
        """Commit the change together with the new id high-water marks.

        The marks are taken before removals apply, so an id that existed once
        keeps the marks above it even after its rows are gone.
        """
        marks = self.high_water()
        sources = (
            ("job_roles", "role_id"),
            ("staff", "employee_id"),
            ("skill_ratings", "employee_id"),
            ("skill_ratings", "rating_id"),
        )
        for name, col in sources:
            seen = [self.read(name).select(col)]
            new = [*change.append.items(), *change.rewrite.items(), *((k, df) for k, (_, df) in change.replace.items())]
            seen += [df.select(col) for key, df in new if key == name]
            for df in seen:
                v = df.agg(F.max(col)).first()[0]
                if v is not None:
                    marks[col] = max(marks[col], int(v))
        change.rewrite[HIGH_WATER] = self.spark.createDataFrame(
            [tuple(marks[c] for c in HIGH_WATER_COLUMNS)], ", ".join(f"{c} long" for c in HIGH_WATER_COLUMNS)
        )
        return self.tables.commit(change.rewrite, change.append, self.source_folders(), change.replace)

    def ratings_without(self, ids: DataFrame) -> tuple[list[str], DataFrame]:
        """Files of the rating log that hold none of the employees ``ids``, and the others' rows without them.

        Only the id column is read to tell the files apart. Rewritten rows are
        laid out by employee, so that later removals find them in few files.
        """
        log = self.read("skill_ratings")
        holding = log.select("employee_id", F.input_file_name().alias("file")).join(ids, "employee_id", "left_semi")
        touched = {r["file"] for r in holding.select("file").distinct().collect()}
        files = [(unquote(f), f in touched) for f in log.inputFiles()]
        held = [f for f, hit in files if hit]
        rows = self.spark.read.parquet(*held) if held else log.limit(0)
        return [f for f, hit in files if not hit], ops.without_ids(rows.select(*RATING_COLUMNS), ids)

    def last_segment(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.tables.current()[name][-1])


# --- steps ---------------------------------------------------------------------------------------


def role_step(store: SkillsStore, roles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new catalog, added roles) for the queued role requests."""
    return ops.add_roles(roles, store.request("role_requests"), store.high_water()["role_id"])


def batch_step(store: SkillsStore, staff: DataFrame, ratings: DataFrame, roles: DataFrame) -> ops.BatchOutcome:
    """Validate and number the change batches not yet in the batch log."""
    pending = store.request("rating_updates").join(
        store.applied_batches().select("batch_id"), "batch_id", "left_anti"
    )
    marks = store.high_water()
    return ops.apply_batches(pending, staff, ratings, roles, marks["employee_id"], marks["rating_id"])


def _rating_rows(outcome: ops.BatchOutcome) -> DataFrame:
    return outcome.ratings.select(*RATING_COLUMNS)


# --- jobs ----------------------------------------------------------------------------------------


def run_add_roles(store: SkillsStore) -> DataFrame:
    """Add requested roles; returns the whole catalog. A rerun adds nothing."""
    catalog, added = role_step(store, store.read("job_roles"))
    if not added.isEmpty():
        store.commit(Change(append={"job_roles": added}))
    return store.read("job_roles")


def run_change_batches(store: SkillsStore) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply pending change batches; returns (batch log rows, appended ratings, new staff rows)."""
    staff, ratings, roles = store.read("staff"), store.read("skill_ratings"), store.read("job_roles")
    outcome = batch_step(store, staff, ratings, roles)
    log = ops.batch_log(outcome)
    if log.isEmpty():
        empty = store.spark.createDataFrame([], BATCH_LOG_SCHEMA)
        return empty, outcome.ratings.limit(0), outcome.new_staff.limit(0)
    store.commit(
        Change(
            append={
                "skill_ratings": _rating_rows(outcome),
                "staff": outcome.new_staff.select("employee_id", "name"),
                "ratings_by_batch": outcome.ratings,
                "new_staff_by_batch": outcome.new_staff,
                BATCH_LOG: log,
            }
        )
    )
    return (
        store.last_segment(BATCH_LOG),
        store.last_segment("ratings_by_batch"),
        store.last_segment("new_staff_by_batch"),
    )


def run_removals(store: SkillsStore) -> DataFrame:
    """Remove requested employees with their ratings; returns the per-id report."""
    staff, ids = store.read("staff"), ops.removed_ids(store.request("staff_removals"))
    report = materialize(ops.removal_report(ids, staff, store.read("skill_ratings")), "removal-report")
    if report.where("found OR ratings_removed > 0").isEmpty():
        return report
    kept, rows = store.ratings_without(ids)
    change = Change(rewrite={"staff": ops.without_ids(staff, ids), "removal_report": report})
    change.replace["skill_ratings"] = kept, rows.repartitionByRange("employee_id")
    store.commit(change)
    return store.last_segment("removal_report")


def run_maintenance(store: SkillsStore) -> DataFrame:
    """Roles, then change batches (against the new catalog), then removals, committed as one version.

    Returns the batch log of every batch seen so far. A rerun finds nothing
    pending and writes nothing.
    """
    roles, staff, ratings = store.read("job_roles"), store.read("staff"), store.read("skill_ratings")
    catalog, added = role_step(store, roles)
    outcome = batch_step(store, staff, ratings, catalog)
    new_log = ops.batch_log(outcome)
    staff2 = staff.select("employee_id", "name").unionByName(outcome.new_staff.select("employee_id", "name"))
    ratings2 = ratings.select(*RATING_COLUMNS).unionByName(
        _rating_rows(outcome)
    )
    ids = ops.removed_ids(store.request("staff_removals"))
    report = materialize(ops.removal_report(ids, staff2, ratings2), "removal-report")
    removing = not report.where("found OR ratings_removed > 0").isEmpty()
    if added.isEmpty() and new_log.isEmpty() and not removing:
        return store.applied_batches()
    change = Change(append={BATCH_LOG: new_log})
    if not added.isEmpty():
        change.append["job_roles"] = added
    if removing:
        kept, rows = store.ratings_without(ids)
        rows = rows.unionByName(ops.without_ids(_rating_rows(outcome), ids))
        change.rewrite["staff"] = ops.without_ids(staff2, ids)
        change.replace["skill_ratings"] = kept, rows.repartitionByRange("employee_id")
    else:
        change.append.update(
            {"staff": outcome.new_staff.select("employee_id", "name"), "skill_ratings": _rating_rows(outcome)}
        )
    store.commit(change)
    return store.applied_batches()


def current_level_table(spark: SparkSession, root: str) -> KeyedTable:
    """The stored current levels: one row per employee and role."""
    return KeyedTable(spark, root, ["employee_id", "role_id"])


def merge_current_levels(table: KeyedTable, new_ratings: DataFrame) -> None:
    """Upsert new ratings: a pair takes the level and time of its newest rating; other rows stay as they are."""
    newest = new_ratings.groupBy("employee_id", "role_id").agg(
        F.max_by("level", "rating_id").alias("level"),
        F.max_by("rated_at", "rating_id").alias("rated_at"),
        F.max("rating_id").alias("rating_id"),
    )
    table.upsert(newest)


def create_skill_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Create the skills tables, empty with their declared schemas, where they do not exist yet.

    Existing tables are left untouched (``ignore`` mode). Returns the tables created.
    """
    created = []
    for name in SKILL_TABLES:
        path = table_path(data_dir, name)
        if read_parquet_or_none(spark, path) is None:
            spark.createDataFrame([], TABLES[name]).write.mode("ignore").parquet(path)
            created.append(name)
    return created


# --- (spark, data_dir) entry points --------------------------------------------------------------


def _store(spark: SparkSession, data_dir: str, job: str) -> SkillsStore:
    return SkillsStore(spark, data_dir, new_run_dir(spark, job))


def add_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The role catalog after adding the queued role requests."""
    return run_add_roles(_store(spark, data_dir, "add_roles")).select("role_id", "role")


def resolve_role_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct role text of the change requests with the id of the exact catalog name, else null."""
    return ops.resolve_role_ids(read_table(spark, data_dir, "rating_updates"), read_table(spark, data_dir, "job_roles"))


def add_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff members created by applied change batches that carry a name but no id."""
    _, _, new_staff = run_change_batches(_store(spark, data_dir, "add_employees"))
    return new_staff.select("batch_id", "employee_id", "name")


def append_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings appended by applied change batches."""
    _, ratings, _ = run_change_batches(_store(spark, data_dir, "append_ratings"))
    return ratings.select("rating_id", "batch_id", "employee_id", "role_id", "level", "rated_at")


def delete_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested id: whether staff had it and how many ratings were removed with it."""
    return run_removals(_store(spark, data_dir, "delete_employees")).select("employee_id", "found", "ratings_removed")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the skills tables' keys, foreign keys, non-null columns or level range."""
    return ops.constraint_violations(
        read_table(spark, data_dir, "job_roles"),
        read_table(spark, data_dir, "staff"),
        read_table(spark, data_dir, "skill_ratings"),
    )


def skill_maintenance_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch log after roles, change batches and removals have been applied."""
    return run_maintenance(_store(spark, data_dir, "skill_maintenance"))


def skill_current_level_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored current levels after merging the ratings of applied change batches."""
    root = new_run_dir(spark, "current_level_merge")
    store = SkillsStore(spark, data_dir, root + "/store")
    staff, ratings, roles = store.read("staff"), store.read("skill_ratings"), store.read("job_roles")
    levels = current_level_table(spark, root + "/current_levels")
    levels.upsert(skills_ops.current_levels(skills_ops.records(ratings, staff, roles)).drop("name", "role"))
    new = materialize(batch_step(store, staff, ratings, roles).ratings, "new-ratings")
    if not new.isEmpty():
        merge_current_levels(levels, new)
    return levels.read().select("employee_id", "role_id", "level", "rated_at")

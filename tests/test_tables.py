"""Keyed tables, their upserts and merges, and the narrow-scan spreader."""

from __future__ import annotations

import glob

import pytest

from workforce.sources import tables
from workforce.sources.keyed import MAX_SEGMENTS, KeyedTable
from workforce.sources.tables import spread_narrow_input
from workforce.sources.versions import VersionedTables


def _upsert(spark, table, rows):
    table.upsert(spark.createDataFrame(list(rows.items()), "k int, v string"))


def test_upserts_replace_by_key_over_many_segments(spark, scratch):
    table, want = KeyedTable(spark, f"{scratch}/keyed", ["k"]), {}
    assert table.read() is None
    for step in range(MAX_SEGMENTS + 1):
        rows = {k: f"{step}/{k}" for k in (range(500) if step == 0 else range(step, step + 4))}
        _upsert(spark, table, rows)
        want |= rows
    _upsert(spark, table, rows)  # a repeated step changes nothing
    assert dict(table.read().collect()) == want
    assert len(table.versions.current()["rows"]) <= MAX_SEGMENTS
    # the large first segment was not rewritten for the small ones
    assert "v000001" in table.versions.current()["rows"][0]


@pytest.mark.parametrize("stopped_at", [1, 2])
def test_an_upsert_stopped_before_its_record_changes_nothing(spark, scratch, monkeypatch, stopped_at):
    root = f"{scratch}/stopped-{stopped_at}"
    table = KeyedTable(spark, root, ["k"])
    if stopped_at == 2:
        _upsert(spark, table, {1: "a", 2: "b"})
    before = {} if stopped_at == 1 else {1: "a", 2: "b"}
    with monkeypatch.context() as patched:
        patched.setattr(VersionedTables, "_record", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            _upsert(spark, table, {2: "B", 3: "c"})
    assert glob.glob(f"{root}/v*/rows/*.parquet")  # the rows were written, but not listed
    again = KeyedTable(spark, root, ["k"])
    assert dict(again.read().collect() if again.read() else []) == before
    _upsert(spark, again, {2: "B", 3: "c"})
    assert dict(again.read().collect()) == before | {2: "B", 3: "c"}


def test_spread_only_narrow_scans(spark, scratch):
    target = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 1000, numPartitions=1)
    spread = spread_narrow_input(narrow, ["id"])
    assert spread.rdd.getNumPartitions() == target
    assert sorted(r.id for r in spread.collect()) == list(range(1000))
    wide = spark.range(0, 1000, numPartitions=target * 2)
    assert spread_narrow_input(wide) is wide


def test_a_narrow_scan_of_many_rows_is_spread_over_more_tasks_than_cores(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    spread = spread_narrow_input(spark.range(0, 30 * cores, 1, 1), ["id"])
    assert spread.rdd.getNumPartitions() == 3 * cores
    assert spread.count() == 30 * cores

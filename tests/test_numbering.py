"""Distributed positions against a brute-force sort, with a hot group, nulls and ties."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from workforce.operators.numbering import number_rows


def test_positions_match_a_sort_per_group(spark):
    rnd = random.Random(7)
    # One group holds a third of the rows; a null group and single-row groups too.
    rows = [("hot", rnd.randint(0, 50), i) for i in range(600)]
    rows += [(f"g{rnd.randint(0, 40)}", rnd.randint(0, 50), 600 + i) for i in range(1100)]
    rows += [(None, rnd.randint(0, 5), 2000 + i) for i in range(30)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(7)
    out = number_rows(df, [F.col("v").desc(), F.col("id")], ["g"]).collect()
    got = {(r.g, r.id): r.position for r in out}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        for pos, r in enumerate(members, start=1):
            expected[(g, r[2])] = pos
    assert len(out) == len(rows)
    assert got == expected


def test_global_positions_are_dense(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    out = number_rows(df, [F.col("k")]).collect()
    assert sorted((r.k, r.position) for r in out) == [(k, k + 1) for k in range(5000)]

"""Positions (1, 2, 3, ...) in a sort order, computed without a single-task window.

``row_number()`` over an unpartitioned window, or over a window partitioned by a
hot key, moves the whole table (or the whole hot group) into one task. Here the
rows are range-partitioned and sorted by the grouping and order keys instead, so
a large group is spread over many tasks. Each task numbers its rows locally
(``monotonically_increasing_id`` is dense within a partition); a small table of
per-(partition, group) counts then gives every group's offset in each partition.
That table has at most (partitions + groups) rows.

The order keys must make the order total (add a unique tie-breaker). The
sorted, id-tagged rows are written once to the shared checkpoint folder before
the counts are taken: range boundaries come from sampling, so two separate
evaluations of the sort could split the rows differently, and the written copy
makes both uses read the same ids. It also cuts the lineage, so a lost
executor re-reads those files rather than recomputing from the sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "position",
    few_groups: bool = False,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``partition_by`` group.

    The offsets table has at most (partitions + groups) rows. It is broadcast
    when there is no grouping or the caller vouches that the groups are few
    (``few_groups``, e.g. a fixed catalog); otherwise the planner chooses.
    """
    groups = list(partition_by)
    tagged = df.orderBy(*[F.col(g) for g in groups], *order_by).withColumn("_rid", F.monotonically_increasing_id())
    ids = (
        materialize(tagged, "numbered")
        .withColumn("_part", F.shiftright("_rid", _ROW_BITS))
        .withColumn("_local", F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    )
    group_keys = [F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)]
    stats = ids.groupBy("_part", *group_keys).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*[f"_g{i}" for i in range(len(groups))]).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if not groups or few_groups:
        stats = F.broadcast(stats)
    cond = ids["_part"] == stats["_part"]
    for i, g in enumerate(groups):
        cond = cond & ids[g].eqNullSafe(stats[f"_g{i}"])
    out = ids.join(stats, cond, "inner").withColumn(
        name, (F.col("_before") + F.col("_local") - F.col("_first") + F.lit(1)).cast("int")
    )
    return out.select(*df.columns, name)


def running_sum(df: DataFrame, value: str, order_by: Sequence[Column | str], partition_by: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group up to and including each row.

    As with :func:`number_rows`, a group may span many tasks: each adds up its own rows,
    and what the tasks before it hold of the group comes from a small table of sums.
    """
    groups = list(partition_by)
    tagged = df.orderBy(*[F.col(g) for g in groups], *order_by).withColumn("_rid", F.monotonically_increasing_id())
    ids = materialize(tagged, "summed").withColumn("_part", F.shiftright("_rid", _ROW_BITS))
    here = Window.partitionBy("_part", *groups).orderBy("_rid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ids.groupBy("_part", *groups).agg(F.sum(value).alias("_sum"))
    sums = sums.select("_part", *groups, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    out = ids.withColumn("_here", F.sum(value).over(here)).join(sums, ["_part", *groups])
    return out.select(*df.columns, (F.col("_before") + F.col("_here")).alias(name))

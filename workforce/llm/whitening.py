"""Whitening of embeddings: directions with unit variance and no correlation.

Many rows share one vector (copies of a text, templates), so the work is done
on distinct vectors: rows are grouped by vector, each vector counts once (or as
often as it occurs) in the covariance, and each is projected once. The results
are joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.session import materialize
from workforce.sources import read_table

#: Scaled entries from here on are not exact as doubles; such vectors are left out.
EXACT_BELOW = float(1 << 52)
#: Variance below this share of the largest is rounding noise: the direction is constant.
NOISE = 1e-12
RESULTS = {
    "component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double",
}


def scaled_entries(vector: str, scale: int, shift: int) -> Column:
    """``floor(scale * entry) + shift`` of every entry; null for a vector that can't be scaled.

    That is one that is null or empty, or holds an entry that is null, not
    finite or too large to stay exact.
    """

    def entry(e: Column) -> Column:
        return e.cast("double") * F.lit(float(scale))

    usable = F.forall(vector, lambda e: F.coalesce(F.abs(entry(e)) < F.lit(EXACT_BELOW), F.lit(False)))
    cells = F.transform(vector, lambda e: F.floor(F.when(F.abs(entry(e)) < F.lit(EXACT_BELOW), entry(e))) + F.lit(shift))
    return F.when(usable & (F.size(vector) > 0), cells)


def matrix_of(column: pa.Array) -> np.ndarray:
    """A list column without nulls, all lists equally long, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def moments(rows: DataFrame, column: str, weight: str, centre: np.ndarray) -> np.ndarray:
    """Weighted sums of products of every two centred dimensions, added up over all rows.

    Every task multiplies its own rows and hands on one matrix; only the sum,
    whose size depends on the dimensions alone, reaches the driver.
    """
    d = len(centre)
    upper = np.triu_indices(d)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            x = matrix_of(batch.column(column)) - centre
            total += (x * batch.column(weight).to_numpy()[:, None]).T @ x
        yield pa.RecordBatch.from_arrays(
            [pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()), pa.array(total[upper])], ["i", "j", "v"]
        )

    sums = rows.select(column, weight).mapInArrow(partial, "i int, j int, v double")
    found = sums.groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    out = np.zeros((d, d))
    out[found["i"], found["j"]] = found["v"]
    return out + np.triu(out, 1).T


def squared_distance(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sum over dimensions of ``(n * x - sums) ** 2`` per row; null where it exceeds 64 bits."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums.tolist()), default=0)
    wide = largest * largest * max(x.shape[1], 1) >= 1 << 63
    if not wide:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    y = np.abs(x.astype(object) * n - sums.astype(object))
    if int(y.max()) ** 2 * x.shape[1] < 1 << 63:
        return (y.astype(np.int64) ** 2).sum(axis=1).tolist()
    return [v if v < 1 << 63 else None for v in (y * y).sum(axis=1).tolist()]


def whiten(
    vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = 16,
    scale: int = 64, shift: int = 1_000_000, by_count: bool = False,
) -> DataFrame:
    """Whitened coordinates of every usable vector along the ``components`` directions of most variance.

    Returns one row per input row and component: ``key``, ``component`` (from 1,
    by falling variance), ``n`` (total weight of the fit), ``deviation`` (exact
    squared distance of the scaled vector from the mean, times ``n`` squared;
    null beyond 64 bits), ``whitened``, ``explained`` (share of the total variance) and
    ``identity_error`` (largest deviation of the whitened vectors' covariance
    from the identity).

    Vectors are scaled to whole numbers first (see :func:`scaled_entries`), which
    makes equal vectors equal exactly. Each distinct vector weighs 1 in the fit,
    or as much as it has rows with ``by_count``. Unusable vectors are left out, as are those of
    another length than most distinct vectors have (of equally frequent lengths, the
    longest counts). Along a direction without variance, ``whitened`` is null. No
    usable vector gives an empty result; repeated rows give repeated results.
    """
    rows = vectors.select(F.col(key).alias("_key"), scaled_entries(column, scale, shift).alias("x")).where("x is not null")
    rows = materialize(rows, "scaled-vectors")
    weight = F.count(F.lit(1)).cast("double") if by_count else F.lit(1.0)
    distinct = materialize(rows.groupBy("x").agg(weight.alias("w")), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("d")).agg(F.count(F.lit(1)).alias("c")).orderBy(F.desc("c"), F.desc("d"))
    usual = lengths.first()
    if usual is None:
        return vectors.where("false").select(key, *[F.lit(None).cast(t).alias(c) for c, t in RESULTS.items()])
    d = usual["d"]
    distinct = distinct.where(F.size("x") == d)
    # Whole weights times whole entries: decimals keep the sums exact at any size.
    entries = distinct.select("w", F.posexplode("x").alias("i", "v"))
    sums = entries.groupBy("i").agg(
        F.sum(F.col("v").cast("decimal(20,0)") * F.col("w").cast("decimal(18,0)")).alias("s"), F.sum("w").alias("n")
    ).orderBy("i").collect()
    n = int(sums[0]["n"])
    totals = np.array([int(r["s"]) for r in sums], dtype=object)
    mean = np.array([int(r["s"]) / n for r in sums])
    variance, directions = np.linalg.eigh(moments(distinct, "x", "w", mean) / n)
    order = np.argsort(-variance)[:components]
    kept, trace = variance[order], float(variance.sum())
    varies = kept > max(kept[0], 0.0) * NOISE
    project = directions[:, order] / np.sqrt(np.where(varies, kept, 1.0))
    if max(map(abs, totals.tolist())) < 1 << 63:
        totals = totals.astype(np.int64)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix_of(batch.column("x"))
            coordinates = pa.array(list((x - mean) @ project), pa.list_(pa.float64()))
            far = pa.array(squared_distance(x, n, totals), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("w"), far, coordinates], ["x", "w", "deviation", "z"]
            )

    done = materialize(distinct.mapInArrow(apply, "x array<long>, w double, deviation long, z array<double>"), "whitened")
    spread = moments(done, "z", "w", np.zeros(len(order))) / n
    inside = np.ix_(varies, varies)
    error = float(np.abs(spread[inside] - np.eye(int(varies.sum()))).max(initial=0.0))
    share = kept / trace if trace > 0 else np.zeros(len(kept))
    facts = [
        F.struct(F.lit(i + 1).alias("component"), F.lit(float(share[i])).alias("explained"), F.lit(bool(varies[i])).alias("varies"))
        for i in range(len(order))
    ]
    # A vector that very many rows share is one large group of this join, which
    # adaptive execution splits.
    found = rows.join(done.select("x", "deviation", "z"), "x").select("_key", "deviation", "z", F.explode(F.array(*facts)).alias("f"))
    return found.select(
        F.col("_key").alias(key),
        F.col("f.component").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.when(F.col("f.varies"), F.element_at("z", F.col("f.component"))).alias("whitened"),
        F.col("f.explained").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``embeddings`` table in 16 whitened directions, fitted to every distinct vector once."""
    return whiten(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))

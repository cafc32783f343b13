"""Exact top-k search by inner product with a pair of cover trees.

Queries and data are dealt into blocks of bounded size; every query block meets
every data block, as an exact search against all rows demands. In a task, both
blocks are indexed in a cover tree: a node has a centre, and its radius covers
all points below it. The two trees are walked together, and a pair of nodes is
dropped when even the closest fit of the two balls scores below the worst k-th
score in the query node.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.session import materialize
from workforce.sources import read_table

DATA_BLOCK, QUERY_BLOCK = 1 << 15, 1 << 12
#: Points in a leaf, and children of a node at most; a node whose cover isn't reached with so many keeps wider children.
LEAF, CHILDREN = 128, 16


@dataclass
class Node:
    """Points ``rows`` within ``radius`` of ``centre``; a leaf has no children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, first: int = 0) -> Node:
    """Build a cover tree top-down: children's centres are spread out until they cover the node at half its radius."""
    rows = np.arange(len(points)) if rows is None else rows
    here = points[rows]
    near = np.linalg.norm(here - here[first], axis=1)
    node = Node(rows, here[first], float(near.max()))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    owner, centres = np.zeros(len(rows), np.int64), [first]
    while near.max() > node.radius / 2 and len(centres) < CHILDREN:
        far = int(near.argmax())
        distance = np.linalg.norm(here - here[far], axis=1)
        owner[distance < near] = len(centres)
        near = np.minimum(near, distance)
        centres.append(far)
    for i, centre in enumerate(centres):
        mine = np.flatnonzero(owner == i)
        node.children.append(cover_tree(points, rows[mine], int(np.searchsorted(mine, centre))))
    return node


def best_scores(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best points of each query, best first, ties to the smaller id; a point is no match for its own id.

    Missing places have score minus infinity. Values must be whole numbers
    small enough for exact products, or the scores carry rounding errors.
    """
    queries, points = queries.astype(np.float64), points.astype(np.float64)
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    if not len(queries) or not len(points):
        return scores, found

    def bound(q: Node, x: Node) -> float:
        """No product of points of the two balls is larger; the margin covers rounding."""
        widest = q.radius * (np.linalg.norm(x.centre) + x.radius) + x.radius * np.linalg.norm(q.centre)
        return float(q.centre @ x.centre) + widest * (1 + 1e-9) + 1e-6

    stack = [(np.inf, cover_tree(queries), cover_tree(points))]
    while stack:
        most, q, x = stack.pop()
        if most < scores[q.rows, -1].min():
            continue
        if not q.children and not x.children:
            score = queries[q.rows] @ points[x.rows].T
            own = query_ids[q.rows][:, None] == ids[x.rows][None, :]
            score = np.hstack([scores[q.rows], np.where(own, -np.inf, score)])
            name = np.hstack([found[q.rows], np.where(own, np.iinfo(np.int64).max, ids[x.rows][None, :])])
            order = np.lexsort((name, -score), axis=1)[:, :k]
            scores[q.rows], found[q.rows] = np.take_along_axis(score, order, 1), np.take_along_axis(name, order, 1)
            continue
        split_query = q.children and (not x.children or q.radius > x.radius)
        pairs = [(c, x) for c in q.children] if split_query else [(q, c) for c in x.children]
        # the most promising pair is taken next, which raises the k-th scores early
        stack += sorted(((bound(a, b), a, b) for a, b in pairs), key=lambda t: t[0])
    return scores, found


def top_k(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of ``data`` for every row of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both have ``vec_id`` (long) and ``vector`` (array of whole numbers, stored
    as long). Rows without id or vector, or with a null component, take no
    part. Repeated data rows count as often as they occur; a repeated query
    is answered once. Fewer candidates than ``k`` give fewer rows. All
    vectors need one length; other lengths fail the job.
    """
    whole = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    queries, data = queries.where(whole).dropDuplicates(["vec_id"]), data.where(whole)
    n_query, n_data = -(-queries.count() // QUERY_BLOCK), -(-data.count() // DATA_BLOCK)
    if not n_query or not n_data:
        empty = "query_id long, rank int, vec_id long, score long"
        return queries.sparkSession.createDataFrame([], empty)
    # repeats of an id are spread too, so rows are dealt by a number; written, it is the same in all copies of a row
    data = materialize(data.select("vec_id", "vector", F.monotonically_increasing_id().alias("row")), "vectors")

    def dealt(df: DataFrame, by: str, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        """Deal rows evenly over ``blocks`` by a value fixed per row, with a copy for each block of the other side."""
        block = F.pmod(F.xxhash64(by), F.lit(blocks)).cast("int")
        return df.select("vec_id", "vector", block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    def search(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        if q.empty or x.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        ids = q["vec_id"].to_numpy()
        scores, found = best_scores(np.stack(q["vector"]), ids, np.stack(x["vector"]), x["vec_id"].to_numpy(), k)
        row, place = np.nonzero(np.isfinite(scores))
        return pd.DataFrame({"query_id": ids[row], "vec_id": found[row, place], "score": scores[row, place].astype(np.int64)})

    left = dealt(queries, "vec_id", "q", n_query, "x", n_data).groupBy("q", "x")
    right = dealt(data, "row", "x", n_data, "q", n_query).groupBy("q", "x")
    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50, scale: int = 256) -> DataFrame:
    """The ``k`` nearest embeddings of every query vector (ids divisible by ``every``), components scaled to whole numbers."""
    table = read_table(spark, data_dir, "embeddings")
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = table.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )
    return top_k(vectors.where(F.col("vec_id") % every == 0), vectors, k)

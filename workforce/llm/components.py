"""Connected components of a graph given as an edge table, by repeated distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (``a``, ``b``) with the smallest vertex it can reach: ``vertex``, ``label``.

    Each pass takes the smallest label among the neighbours and then the label
    of that label, so labels travel in growing leaps. Vertices and edges stay
    distributed; each pass is written to shared storage, so a lost executor
    repeats little and the plan stays short. Null vertices are left out.
    """
    both = edges.union(edges.select("b", "a")).where("a is not null and b is not null").distinct()
    both = materialize(both, "edges")
    labels = materialize(
        both.groupBy(F.col("a").alias("vertex")).agg(F.min("b").alias("near")).select(
            "vertex", F.least("vertex", "near").alias("label")
        ),
        "labels",
    )
    while True:
        near = (
            both.join(labels, both["b"] == labels["vertex"])
            .groupBy(both["a"].alias("vertex"))
            .agg(F.min("label").alias("near"))
        )
        hooked = labels.join(near, "vertex").select("vertex", F.col("label").alias("old"), F.least("label", "near").alias("new"))
        roots = labels.select(F.col("vertex").alias("new"), F.col("label").alias("root"))
        leapt = hooked.join(roots, "new").select("vertex", F.least("new", "root").alias("label"), "old")
        leapt = materialize(leapt, "labels")
        labels = leapt.select("vertex", "label")
        if leapt.where("label <> old").isEmpty():
            return labels

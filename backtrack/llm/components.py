"""Connected components of an undirected graph given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backtrack.sources.store import materialize


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node in ``edges`` (a, b); a component is its smallest node.

    Each round takes the smallest label among the neighbours, then the label's own label.
    Rounds are written out, so a lost executor costs one round, and all joins are between
    written tables, so Spark can split the partition of a node with very many neighbours.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both.where("a <> b").distinct(), "edges")
    labels = materialize(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        .select("node", F.least("node", "least").alias("component"), F.lit(True).alias("moved")), "labels")
    while not labels.where("moved").isEmpty():
        near = both.join(labels.select(F.col("node").alias("a"), "component"), "a").groupBy(
            F.col("b").alias("node")).agg(F.min("component").alias("near"))
        near = materialize(
            labels.join(near, "node").select(
                "node", F.col("component").alias("old"), F.least("component", "near").alias("label")), "near-labels")
        further = near.select(F.col("node").alias("label"), F.col("label").alias("further"))
        labels = materialize(
            near.join(further, "label").select(
                "node", F.least("label", "further").alias("component"),
                (F.least("label", "further") < F.col("old")).alias("moved")), "labels")
    return labels.select("node", "component")

"""Connected components of a graph given by its edges, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briskload.llm.tables import narrow, written


def _roots(parents: DataFrame) -> DataFrame:
    """node and root, from node and its smaller parent: each step doubles the distance looked back."""
    roots = written(parents.select("node", F.col("parent").alias("root")), "roots")
    while True:
        above = narrow(roots.select(F.col("node").alias("_node"), F.col("root").alias("_root")))
        found = roots.join(above, F.col("root") == F.col("_node"), "left")
        if found.where("_root IS NOT NULL").isEmpty():
            return roots
        roots = written(found.select("node", F.coalesce("_root", "root").alias("root")), "roots")


def _moved(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """The column with each node replaced by its root."""
    near = narrow(roots.select(F.col("node").alias("_node"), F.col("root").alias("_root")))
    return (df.join(near, F.col(column) == F.col("_node"), "left")
            .withColumn(column, F.coalesce("_root", column)).drop("_node", "_root"))


def connected(edges: DataFrame) -> DataFrame:
    """For each node of edges (a, b) that isn't its component's smallest: node and that root.

    In each round every node with a smaller neighbour joins its smallest one. That at least halves
    the nodes that still have edges, so the number of rounds grows with the logarithm of a component.
    """
    labels = None
    while True:
        edges = written(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .distinct(), "edges")
        if labels is not None and edges.isEmpty():
            return labels
        roots = _roots(edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent")))
        labels = roots if labels is None else written(_moved(labels, "root", roots).unionByName(
            roots.join(labels.select("node"), "node", "left_anti")), "labels")
        edges = _moved(_moved(edges, "a", roots), "b", roots)

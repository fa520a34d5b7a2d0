"""In-memory and distributed connected components algorithms."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import broadcast_if_small, materialized, scratch


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the union-find roots after adding edges (`left`, `right`). A root is its component's smallest node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `node` and `root` for every non-root node, where `root` is the smallest node in its component.

    `input_edges` has two node columns. Large-star and small-star steps (Kiveris et al., 2014) alternate until the graph
    is a star forest. Each step is a min aggregation and a join, so a high-degree node doesn't have to fit in one task.
    """
    pairs = input_edges.dropna().toDF("left", "right").filter("left != right")
    with scratch(input_edges.sparkSession) as materialize:
        edges = materialize(
            pairs.select(
                F.greatest(*pairs).alias("node"), F.least(*pairs).alias("root")
            ).distinct()
        )
        while not _is_star_forest(edges):
            for step in (_large_star, _small_star):
                min_neighbours = materialize(
                    edges.groupBy("node").agg(F.min("root").alias("least"))
                )
                edges = materialize(step(edges, broadcast_if_small(min_neighbours)))
        return materialized(edges)


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_by_root = least.withColumnRenamed("node", "root")
    return edges.join(min_by_root, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(least, "node")
        .select(source_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return true if no node has multiple roots and no root has a root of its own."""
    nodes = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    return (
        nodes.groupBy("id")
        .agg((F.bool_or("has_root") & (F.count("*") > 1)).alias("inner"))
        .filter("inner")
        .isEmpty()
    )

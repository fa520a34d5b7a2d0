"""Resolve parent chains to their roots by pointer jumping, using O(log n) joins for chains of length n."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millrace.session import checkpoint_dataframe


def trace_to_roots(edges: DataFrame) -> DataFrame:
    """Find the root of each node in `edges`, which has one row per `node` with a nullable `parent`.

    Returns `root`, `depth` and `outcome` for each node with a parent. The outcome is 'complete' if the
    chain ends at a node with no parent, 'dangling' if it references an unknown node, and 'loop', with
    null root and depth, if it enters a cycle.
    """
    edges = checkpoint_dataframe(edges)
    unresolved = edges.dropna(subset="parent").selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS settled"
    )
    resolved = []
    while True:
        hops = reduce(DataFrame.union, resolved, unresolved).toDF(
            "root", "next_root", "next_depth", "next_settled"
        )
        # Adaptive query execution handles the join skew when many chains converge on one node.
        advanced = unresolved.join(hops, "root", "left").selectExpr(
            "node",
            "coalesce(next_root, root) AS root",
            "depth + coalesce(next_depth, 0) AS depth",
            "coalesce(next_settled, true) AS settled",
        )
        metrics = Observation()
        advanced = checkpoint_dataframe(
            advanced.observe(
                metrics,
                F.count_if("settled").alias("settled"),
                F.count("*").alias("all"),
            )
        )
        resolved.append(advanced.filter("settled"))
        unresolved = advanced.filter("NOT settled")
        # Each iteration resolves at least one node of every acyclic chain, so no progress means only cycles remain.
        if metrics.get["settled"] in (0, metrics.get["all"]):
            break

    known_nodes = edges.selectExpr("node AS root", "'complete' AS outcome")
    roots = reduce(DataFrame.union, resolved).join(known_nodes, "root", "left")
    roots = roots.selectExpr(
        "node",
        "root",
        "int(depth) AS depth",
        "coalesce(outcome, 'dangling') AS outcome",
    )
    return roots.unionByName(
        unresolved.selectExpr("node", "'loop' AS outcome"), allowMissingColumns=True
    )

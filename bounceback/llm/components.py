"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step computes a per-node minimum with map-side aggregation, then runs a join that adaptive query execution can
split. No task needs all edges of a node, and even a long chain converges in a roughly logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.llm.frames import skew_join_totals
from bounceback.sources.storage import staged


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root`` (minimum node), given edges between ``left`` and ``right``.

    Roots have no row of their own.
    """
    directed_edges = input_edges.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    edges = staged(directed_edges.where("node > root").distinct(), "edges")
    while not _has_converged(edges):
        edges = staged(_small_star(staged(_large_star(edges), "edges")), "edges")
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = skew_join_totals(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = skew_join_totals(edges, _min_neighbours(edges), "node")
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (vertex, points, is_root)"
    )
    role_counts = endpoints.groupBy("vertex").agg(
        (F.sum("points") + F.max("is_root")).alias("roles")
    )
    return role_counts.where("roles > 1").count() == 0

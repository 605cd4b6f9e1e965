"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwood.files import materialize, materialize_with_cleanup


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add a ``least`` column to each edge: the minimum id among the node and all its neighbours.

    A single node may have a third of all edges, so the join is salted to mitigate skew. A node's edges
    are spread across tasks, and only one partial minimum per salt is shuffled to a single partition.
    """
    spark = edges.sparkSession
    num_salts = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    salted_edges = edges.withColumn(
        "salt", F.pmod(F.xxhash64("neighbour"), F.lit(num_salts))
    )
    partial_mins = salted_edges.groupBy("node", "salt").agg(
        F.min("neighbour").alias("least")
    )
    node_mins = partial_mins.withColumn(
        "least", F.least("node", F.min("least").over(Window.partitionBy("node")))
    )
    return salted_edges.join(node_mins, ["node", "salt"])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        F.col("neighbour") > F.col("node")
    )
    return larger_neighbours.selectExpr("neighbour AS node", "least AS neighbour")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_edges = _with_min_neighbour(edges).selectExpr(
        "if(neighbour = least, node, neighbour) AS node", "least AS neighbour"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return not nodes.where("least < node AND degree > 1").count()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``root``, the minimum node id in its component.

    ``pairs`` is an undirected edge list with two integer columns and may contain duplicates.
    Self-loops and edges with a null endpoint are ignored. Each iteration is materialized, so losing
    an executor only requires rerunning its own tasks.
    """

    def compute_components() -> DataFrame:
        edges = pairs.select(
            F.greatest(*pairs.columns).alias("node"),
            F.least(*pairs.columns).alias("neighbour"),
        )
        edges = materialize(edges.where(F.col("node") > F.col("neighbour")).distinct())
        while not _is_star_forest(edges):
            edges = materialize(_small_star(_large_star(edges)))
        roots = edges.selectExpr("neighbour AS node", "neighbour AS root").distinct()
        return roots.union(edges)

    return materialize_with_cleanup(pairs.sparkSession, compute_components)

"""Connected components of an edge list, using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and even a long chain converges in a logarithmic number of steps. Each node's minimum
neighbour is computed with a salted aggregation and joined back, so adjacency lists are never
materialized and the edges of a high-degree node stay distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stillroom.llm.frames import compact_checkpoint

N_SALTS = 1024


def add_salt(df: DataFrame, *columns: str) -> DataFrame:
    """Add a ``salt`` column for spreading the rows of a hot key across partitions."""
    return df.withColumn("salt", F.pmod(F.xxhash64(*columns), F.lit(N_SALTS)))


def min_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return each key's minimum value as ``least``, with one row per (key, salt) pair."""
    partial_mins = df.groupBy(key, "salt").agg(F.min(value).alias("least"))
    return partial_mins.withColumn(
        "least", F.min("least").over(Window.partitionBy(key))
    )


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``least``, the minimum of each edge's ``endpoint`` node and that node's neighbours."""
    edges = add_salt(edges, "high", "low")
    endpoints = edges.selectExpr("explode(array(high, low)) AS node", "salt", "low")
    min_neighbours = min_per_key(endpoints, "node", "low").withColumnRenamed(
        "node", endpoint
    )
    return edges.join(min_neighbours, [endpoint, "salt"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return _with_min_neighbour(edges, "low").selectExpr("high", "least AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = _with_min_neighbour(edges, "high")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("any(points) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").count() == 0


def roots(edges: DataFrame, expected_edges: int) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    Edges must point from ``high`` to a smaller ``low``. Root nodes have no row of their own.
    ``expected_edges`` is only used to size the checkpoints.
    """
    edges = compact_checkpoint(edges.select("high", "low"), expected_edges)
    while not _is_star_forest(edges):
        edges = compact_checkpoint(_small_star(_large_star(edges)), expected_edges)
    return edges.toDF("node", "root")

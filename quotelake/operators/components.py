"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows logarithmically with the graph's diameter, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.lookup import lookup_join
from quotelake.operators.scratch import scratch_table


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` in an edge list to its ``root``, the smallest node in its component."""
    edges = df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = scratch_table(
        edges.where(F.col("high") != F.col("low")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = scratch_table(_small_star(_large_star(edges)), "edges")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _with_smallest_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``smallest``, the smallest lower neighbour of each edge's ``endpoint``, or null if it has none."""
    neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    return lookup_join(
        edges,
        neighbours.withColumnRenamed("node", endpoint),
        [endpoint],
        spread_by=["high", "low"],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's higher neighbours to its smallest neighbour."""
    return _with_smallest_neighbour(edges, "low").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node, and its other lower neighbours, to its smallest neighbour."""
    child = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        _with_smallest_neighbour(edges, "high")
        .select(child, "smallest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_lower"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("has_lower") == 1) & (F.col("degree") > 1)).isEmpty()

"""Connected components by alternating large-star and small-star passes.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of passes grows with the logarithm of a component's size rather than with its diameter,
and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import join_dimension
from tillhouse.sources.scratch import IterationCheckpointer


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return (
        join_dimension(edges, min_neighbours, "low")
        .select("high", F.coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_dimension(edges, _find_min_neighbours(edges), "high", "inner")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high_end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.sum("is_high_end").alias("downward")
    )
    return degrees.filter((F.col("downward") > 0) & (F.col("links") > 1)).isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the smallest node reachable from it.

    The smallest node in each component has no row of its own.
    """
    checkpointer = IterationCheckpointer()
    current_edges = checkpointer.store(
        edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _has_converged(current_edges):
        current_edges = checkpointer.store(
            _small_star(checkpointer.store(_large_star(current_edges)))
        )
    return current_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )

"""Connected components of a graph.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) turn every component into a star around its smallest node. A chain of n nodes takes about
log n steps, the edge count never grows, and no node's adjacency list is collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.joins import salted_join
from playledger.scratch import materialize, materialize_observed


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component."""
    oriented = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    current_edges = materialize(
        oriented.where(F.col("high") != F.col("low")).distinct()
    )
    while True:
        current_edges, stats = materialize_observed(
            _small_star(_large_star(current_edges)), moved=F.count_if("moved")
        )
        if not stats["moved"]:
            return current_edges.select(
                F.col("high").alias("node"), F.col("low").alias("root")
            )


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = salted_join(
        edges, _min_neighbours(edges, "low"), ["low"], spread_by="high", how="left"
    )
    return joined.select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    is_non_min = F.col("low") != F.col("lowest")
    high = F.when(is_non_min, F.col("low")).otherwise(F.col("high"))
    return (
        salted_join(edges, _min_neighbours(edges, "high"), ["high"], spread_by="low")
        .groupBy(high.alias("high"), F.col("lowest").alias("low"))
        .agg(F.bool_or(F.col("moved") | is_non_min).alias("moved"))
    )

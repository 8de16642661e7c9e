"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges are directed from the larger node, ``high``, to the smaller, ``low``. Both steps preserve connectivity and never
increase the edge count. Each component converges to a star around its minimum node in a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.operators.joins import join_summary
from remitflow.sources.scratch import LoopState


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (node, root) for every non-root node, where the root is the minimum node in its component."""
    edges = df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    state = LoopState(df.sparkSession, "edges")
    edges = state.advance(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = state.advance(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    joined = join_summary(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"], "left"
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return (
        join_summary(edges, _min_neighbours(edges), ["high"])
        .select(high, "least")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return node_stats.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()

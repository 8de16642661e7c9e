"""PageRank and k-cores on bipartite graphs, where each edge connects a ``left`` node to a ``right`` node."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.operators.components import connected_components
from remitflow.operators.joins import join_summary, semi_join, anti_join
from remitflow.operators.partitions import spread
from remitflow.sources.scratch import (
    LoopState,
    cached,
    materialize,
    materialize_with_count,
)

SIDES = ("left", "right")
# Broadcast the right side's scores if their estimated size is within this limit.
MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_NODE = 64
STEPS_PER_CHECKPOINT = 4
PEELS_BEFORE_SHORTCUT = 8


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Run PageRank on distinct (left, right, weight) edges and return (node, score) for the left and right sides.

    Scores are initialized uniformly and updated synchronously. Because each side's scores depend only
    on the other side's, one step propagates two consecutive iterations, ``now`` and ``next``, in a
    single direction. This takes half as many joins as propagating every iteration in both directions.

    If the right side is small enough to broadcast, left node degrees are bounded, so the edges stay
    partitioned by left node and only the right side's partial sums are shuffled. Otherwise, each step
    uses a shuffle join with skew handling for high-degree nodes.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    edges = materialize(edges, "links")
    (left_nodes, left_count), (right_nodes, right_count) = (
        _index_nodes(edges, side) for side in SIDES
    )
    initial_score = 1 / max(left_count + right_count, 1)
    can_broadcast = right_count * _BYTES_PER_NODE <= max_broadcast_bytes
    normalized_edges = _normalize_edge_weights(edges, left_nodes, right_nodes)

    def aggregate_score(score: Column, src: str) -> Column:
        return (1 - damping) * initial_score + damping * F.sum(
            score * F.col(f"{src}_share")
        )

    def propagate_scores(transitions: DataFrame, scores: DataFrame) -> DataFrame:
        src, dst = SIDES if "left" in scores.columns else reversed(SIDES)
        if can_broadcast:
            joined = transitions.join(
                scores.hint("broadcast" if src == "right" else "shuffle_hash"), src
            )
        else:
            joined = join_summary(transitions, scores, [src])
        return joined.groupBy(dst).agg(
            *(aggregate_score(F.col(name), src).alias(name) for name in ("now", "next"))
        )

    with cached(
        spread(normalized_edges, "left").sortWithinPartitions("left")
        if can_broadcast
        else normalized_edges
    ) as transitions:
        scores = transitions.groupBy("right").agg(
            F.lit(initial_score).alias("now"),
            aggregate_score(F.lit(initial_score), "left").alias("next"),
        )
        for iteration in range(1, iterations):
            scores = propagate_scores(transitions, scores)
            if iteration % STEPS_PER_CHECKPOINT == 0 or iteration == iterations - 1:
                scores = materialize(scores, "scores")
        current_side_scores = scores.drop("now").withColumnRenamed("next", "score")
        other_side_scores = (
            propagate_scores(transitions, scores)
            .drop("next")
            .withColumnRenamed("now", "score")
        )
        final_scores = materialize(
            current_side_scores.unionByName(
                other_side_scores, allowMissingColumns=True
            ),
            "scores",
        )
    return _restore_node_names(final_scores, left_nodes, "left"), _restore_node_names(
        final_scores, right_nodes, "right"
    )


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return the k-core of distinct (left, right) edges by repeatedly removing nodes with degree below k."""
    state = LoopState(edges.sparkSession, "links")
    while True:
        edges = state.advance(edges)
        edge_count = edges.count()
        for iteration, side in enumerate(SIDES * PEELS_BEFORE_SHORTCUT):
            edges = state.advance(
                semi_join(
                    edges, degrees(edges, side).filter(F.col("links") >= k), [side]
                )
            )
            previous_count = edge_count
            edge_count = edges.count()
            # The previous iteration already pruned the other side, so an unchanged count means convergence.
            if edge_count == previous_count and iteration > 0:
                return edges
        edges = _prune_low_degree_chains(edges, k)


def degrees(edges: DataFrame, side: str) -> DataFrame:
    """Return each node on the given side with its degree in the ``links`` column."""
    return edges.groupBy(side).agg(F.count("*").alias("links"))


def _prune_low_degree_chains(edges: DataFrame, k: int) -> DataFrame:
    """Remove entire low-degree chains that peeling would remove one edge per iteration.

    A node with degree at most k drops out of the k-core if any neighbour does. A connected component
    of such nodes can therefore be removed as a whole if any of them has degree below k.
    """
    endpoints = {
        f"{side}_node": F.struct(F.lit(side).alias("side"), F.col(side).alias("name"))
        for side in SIDES
    }
    tagged_edges = edges.withColumns(endpoints)
    node_degrees = (
        tagged_edges.select(F.explode(F.array(*endpoints)).alias("node"))
        .groupBy("node")
        .count()
    )
    low_degree_nodes = materialize(node_degrees.filter(F.col("count") <= k), "nodes")
    subgraph_edges = tagged_edges
    for endpoint in endpoints:
        subgraph_edges = semi_join(
            subgraph_edges,
            low_degree_nodes.withColumnRenamed("node", endpoint),
            [endpoint],
        )
    components = low_degree_nodes.join(
        connected_components(subgraph_edges, *endpoints), "node", "left"
    )
    components = components.withColumn("root", F.coalesce("root", "node"))
    roots_to_prune = components.filter(F.col("count") < k).select("root").distinct()
    nodes_to_prune = materialize(
        semi_join(components, roots_to_prune, ["root"]), "nodes"
    )
    for endpoint in endpoints:
        tagged_edges = anti_join(
            tagged_edges, nodes_to_prune.withColumnRenamed("node", endpoint), [endpoint]
        )
    return tagged_edges.drop(*endpoints)


def _index_nodes(edges: DataFrame, side: str) -> tuple[DataFrame, int]:
    """Return one side's nodes, each with its total edge weight and a numeric ID for faster joins, and their count."""
    nodes = edges.groupBy(side).agg(F.sum("weight").alias(f"{side}_weight"))
    # Materialize immediately: the IDs are nondeterministic and could change if a task is rerun.
    return materialize_with_count(
        nodes.withColumn(f"{side}_number", F.monotonically_increasing_id()), "nodes"
    )


def _normalize_edge_weights(
    edges: DataFrame, left_nodes: DataFrame, right_nodes: DataFrame
) -> DataFrame:
    """Replace node names with numeric IDs and normalize edge weights by each endpoint's total weight."""
    return join_summary(
        join_summary(edges, left_nodes, ["left"]), right_nodes, ["right"]
    ).select(
        *(F.col(f"{side}_number").alias(side) for side in SIDES),
        *(
            (F.col("weight") / F.col(f"{side}_weight")).alias(f"{side}_share")
            for side in SIDES
        ),
    )


def _restore_node_names(scores: DataFrame, nodes: DataFrame, side: str) -> DataFrame:
    id_col = f"{side}_number"
    scores_by_id = scores.select(F.col(side).alias(id_col), "score")
    return nodes.join(scores_by_id, id_col).select(F.col(side).alias("node"), "score")

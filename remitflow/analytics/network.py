"""Analytics on the bipartite graph of physicians and payers linked by payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.functions.amounts import is_positive
from remitflow.functions.text import filled
from remitflow.operators.bipartite import degrees, k_core, page_rank
from remitflow.operators.columns import union_with_label
from remitflow.operators.overlap import overlapping_pairs
from remitflow.operators.similar_sets import find_similar_sets


def find_payer_overlaps(payments: DataFrame, min_shared: int = 5) -> DataFrame:
    """Find payer pairs that share at least ``min_shared`` physicians, with their Jaccard similarity."""
    pairs = overlapping_pairs(
        _get_physician_payer_edges(payments).toDF("item", "owner"), min_shared
    )
    shared_count = F.col("shared")
    return pairs.select(
        F.col("owner_a").alias("payer_a"),
        F.col("owner_b").alias("payer_b"),
        shared_count,
        F.col("size_a").alias("physicians_a"),
        F.col("size_b").alias("physicians_b"),
        (shared_count / (F.col("size_a") + F.col("size_b") - shared_count)).alias(
            "overlap"
        ),
    )


def find_similar_physicians(
    payments: DataFrame, min_similarity: float = 0.5, min_payers: int = 3
) -> DataFrame:
    """Match each physician to a peer with a similar set of payers, if one exists.

    The search is approximate: it may miss a few matches but returns no false positives.
    """
    peers = find_similar_sets(
        _get_physician_payer_edges(payments).toDF("owner", "item"),
        min_similarity,
        min_payers,
    )
    return peers.toDF("physician_id", "peer_id", "similarity")


def compute_payment_pagerank(payments: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for every physician and payer, with edges weighted by total amount paid."""
    valid_payments = payments.filter(
        filled("physician_id", "payer") & is_positive(F.col("amount"))
    )
    edges = (
        valid_payments.groupBy("physician_id", "payer")
        .agg(F.sum("amount"))
        .toDF("left", "right", "weight")
    )
    return _union_nodes(*page_rank(edges, iterations), "score")


def core(payments: DataFrame, threshold: float = 1000, k: int = 2) -> DataFrame:
    """Return the nodes and their degrees in the k-core of the graph of payments above ``threshold``."""
    edges = k_core(
        _get_physician_payer_edges(payments.filter(F.col("amount") > threshold)).toDF(
            "left", "right"
        ),
        k,
    )
    return _union_nodes(degrees(edges, "left"), degrees(edges, "right"), "links")


def _get_physician_payer_edges(payments: DataFrame) -> DataFrame:
    return (
        payments.filter(filled("physician_id", "payer"))
        .select("physician_id", "payer")
        .distinct()
    )


def _union_nodes(
    physicians: DataFrame, payers: DataFrame, metric_col: str
) -> DataFrame:
    nodes_by_kind = {
        "physician": physicians.toDF("node_name", metric_col),
        "payer": payers.toDF("node_name", metric_col),
    }
    return union_with_label(nodes_by_kind, "node_kind").select(
        "node_kind", "node_name", metric_col
    )

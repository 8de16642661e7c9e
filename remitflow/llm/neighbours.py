"""Approximate nearest neighbour search with learned partitions (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a bounded sample is split into balanced partitions. A small network learns to predict the partitions
of a vector and its neighbours, which extends the partitioning to the whole space. Each row is assigned to its most
likely partition. A query probes several likely partitions and ranks their rows by exact distance.

Both the queries and the indexed rows are DataFrames, and neither is broadcast. Partitions with many rows or queries
are split into tiles to bound the size of each task. Duplicate vectors that cannot win a tie are pruned before tiling.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.llm.blocks import list_array_to_matrix, sizes_to_offsets, lists
from remitflow.llm.graph_partition import partition_graph, build_knn_graph
from remitflow.llm.learning import TwoLayerNetwork, deterministic_uniform
from remitflow.operators.joins import semi_join, anti_join
from remitflow.operators.partitions import spread
from remitflow.operators.ranking import top_per_group
from remitflow.sources.scratch import materialize

TILE_ROWS = 8192
_SAMPLES_PER_PARTITION = 32
_QUERY_BATCH_SIZE = 256
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, part int, score double"
_TILE_KEYS = ("part", "row_shard", "query_shard")


@dataclass(frozen=True)
class PartitionIndex:
    """Indexed rows (vec_id, embedding, part), row counts per partition, and the routing network."""

    rows: DataFrame
    sizes: np.ndarray
    dimensions: int
    router: TwoLayerNetwork

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int | None = None,
        target_recall: float = 0.95,
        tile_rows: int = TILE_ROWS,
    ) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for the k nearest rows found for each query (vec_id, embedding).

        ``score`` is the Euclidean distance in double precision, with ties broken by the smaller id. A query never
        matches the row with its own id. Queries are filtered and deduplicated as in ``build_index``. Each searches
        its ``probes`` most likely partitions, or more if those contain too few rows. ``probes`` defaults to the
        smallest value whose measured recall reaches ``target_recall``. The result is empty if there are no rows or
        no queries.
        """
        queries = materialize(_prepare_embeddings(queries, self.dimensions), "queries")
        if probes is None:
            probes = 1 + int(
                np.searchsorted(self.recall_by_probes(queries, k), target_recall)
            )
        routed = materialize(
            queries.withColumn("parts", self._routes(probes, k)), "routes"
        )
        routed = routed.select(
            F.col("vec_id").alias("query_id"),
            "embedding",
            F.explode("parts").alias("part"),
        )

        def count_shards(df: DataFrame) -> Column:
            return F.lit(
                (
                    -(-_count_rows_per_partition(df, len(self.sizes)) // tile_rows)
                ).tolist()
            )[F.col("part")]

        def explode_shard_ids(num_shards: Column) -> Column:
            return F.explode(
                F.when(num_shards > 0, F.sequence(F.lit(0), num_shards - 1))
            )

        rows = self.contenders(k)
        num_row_shards = count_shards(rows)
        num_query_shards = count_shards(routed)
        rows = rows.withColumn("row_shard", F.pmod(F.hash("vec_id"), num_row_shards))
        rows = spread(
            rows.withColumn("query_shard", explode_shard_ids(num_query_shards)),
            *_TILE_KEYS
        )
        routed = routed.withColumn(
            "query_shard", F.pmod(F.hash("query_id"), num_query_shards)
        )
        routed = spread(
            routed.withColumn("row_shard", explode_shard_ids(num_row_shards)),
            *_TILE_KEYS
        )
        dimensions = self.dimensions

        def search_tile(query_table: pa.Table, candidates: pa.Table) -> pa.Table:
            return _find_k_nearest(query_table, candidates, dimensions, k)

        matches = (
            routed.groupBy(*_TILE_KEYS)
            .cogroup(rows.groupBy(*_TILE_KEYS))
            .applyInArrow(search_tile, _NEIGHBOUR_SCHEMA)
        )
        return _top_k_per_query(matches, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def contenders(self, k: int) -> DataFrame:
        """Return the indexed rows, dropping duplicate vectors that cannot be in any query's top k.

        Identical vectors tie, so only the k smallest ids are needed, plus one in case a query has one of those ids.
        Vectors with more duplicates are detected by hash, and each task emits only its local top k + 1 per vector.
        """
        hashed = self.rows.withColumn("hash", F.xxhash64("embedding"))
        frequent_hashes = materialize(
            hashed.groupBy("hash").count().filter(F.col("count") > k + 1), "frequent"
        )
        top_duplicates = top_per_group(
            semi_join(hashed, frequent_hashes, ["hash"]),
            ["part", "embedding"],
            [F.col("vec_id")],
            k + 1,
        )
        return (
            anti_join(hashed, frequent_hashes, ["hash"])
            .union(top_duplicates.drop("rank"))
            .drop("hash")
        )

    def recall_by_probes(
        self, queries: DataFrame, k: int, max_queries: int = 256
    ) -> np.ndarray:
        """Measure recall at 1, 2, ... probes against a full brute-force search, using up to ``max_queries`` queries."""
        dimensions = self.dimensions
        num_partitions = len(self.sizes)
        query_sample = _sample_vectors(
            _prepare_embeddings(queries, dimensions), max_queries
        ).rename_columns(["query_id", "embedding"])

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_k_nearest(
                    query_sample, pa.table(batch), dimensions, k
                ).to_batches()

        ground_truth = _top_k_per_query(
            self.rows.mapInArrow(search_brute_force, _NEIGHBOUR_SCHEMA), k
        ).toArrow()
        if not len(ground_truth):
            return np.ones(num_partitions)
        probe_ranks = _rank_partitions(
            self.router, query_sample["embedding"], dimensions
        ).argsort(axis=1)
        query_indices = np.searchsorted(
            query_sample["query_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        return np.cumsum(
            np.bincount(
                probe_ranks[query_indices, ground_truth["part"].to_numpy()],
                minlength=num_partitions,
            )
        ) / len(ground_truth)

    def _routes(self, probes: int, k: int) -> Column:
        router = self.router
        sizes = self.sizes
        dimensions = self.dimensions

        @F.arrow_udf("array<int>")
        def select_partitions(embeddings: pa.Array) -> pa.Array:
            order = _rank_partitions(router, embeddings, dimensions)
            rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
            probe_mask = (np.arange(len(sizes)) < probes) | (rows_before <= k)
            return lists(
                order[probe_mask].astype(np.int32),
                sizes_to_offsets(probe_mask.sum(axis=1)),
            )

        return select_partitions("embedding")


def build_index(
    embeddings: DataFrame,
    max_sample: int = 8192,
    parts: int | None = None,
    degree: int = 10,
    hidden_size: int = 96,
) -> PartitionIndex:
    """Index (vec_id, embedding) rows using partitions learned from a sample of at most ``max_sample`` rows.

    The partition count defaults to half the square root of the row count, capped at one per 32 sampled vectors.
    Raise ``max_sample`` for finer partitions. Rows are dropped if the id is null or the vector is null, empty, all
    zeros, contains a null or non-finite value, or differs from the most common length. Rows are deduplicated by id,
    keeping the greatest vector. Identical vectors with different ids are all kept.
    """
    length_counts = (
        _filter_valid_embeddings(embeddings)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimensions, row_count = length_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    vectors = _prepare_embeddings(embeddings, dimensions)
    sample = (
        list_array_to_matrix(
            _sample_vectors(vectors, max_sample)["embedding"], dimensions
        )
        if row_count
        else np.zeros((1, dimensions))
    )
    sample = np.unique(sample, axis=0).astype(np.float64)

    parts = max(
        1,
        min(
            parts
            or min(math.isqrt(row_count) // 2, len(sample) // _SAMPLES_PER_PARTITION),
            len(sample),
        ),
    )
    graph = build_knn_graph(sample, degree)
    # Use the neighbours' partitions as soft labels, so the top predictions are the partitions worth probing.
    targets = np.zeros((len(sample), parts), np.float32)
    np.add.at(
        targets,
        (np.arange(len(sample))[:, None], partition_graph(graph, parts)[graph]),
        1 / graph.shape[1],
    )
    router = TwoLayerNetwork(sample, targets, hidden_size, steps=600)

    @F.arrow_udf("int")
    def predict_partition(batch: pa.Array) -> pa.Array:
        return pa.array(
            router.logits(list_array_to_matrix(batch, dimensions)).argmax(axis=1),
            pa.int32(),
        )

    rows = materialize(
        vectors.withColumn("part", predict_partition("embedding")), "index"
    )
    return PartitionIndex(
        rows, _count_rows_per_partition(rows, parts), dimensions, router
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    all_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    return rows.filter(
        F.col("vec_id").isNotNull()
        & all_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _prepare_embeddings(embeddings: DataFrame, dimensions: int) -> DataFrame:
    rows = _filter_valid_embeddings(embeddings).filter(
        F.size("embedding") == dimensions
    )
    return rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _sample_vectors(vectors: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows, sorted by id. Sampling on ids alone avoids transferring unsampled vectors."""
    ids = vectors.select("vec_id")
    sample_key = deterministic_uniform("vec_id")
    sampled_ids = (
        ids.filter(sample_key * ids.count() < max_rows)
        .orderBy(sample_key, "vec_id")
        .limit(max_rows)
    )
    return (
        vectors.join(F.broadcast(sampled_ids), "vec_id", "left_semi")
        .toArrow()
        .sort_by("vec_id")
    )


def _count_rows_per_partition(rows: DataFrame, parts: int) -> np.ndarray:
    counts = dict(rows.groupBy("part").count().collect())
    return np.array([counts.get(partition_id, 0) for partition_id in range(parts)])


def _rank_partitions(
    router: TwoLayerNetwork, embeddings: pa.Array, dimensions: int
) -> np.ndarray:
    """Return the partition ids for each vector, ordered from most to least likely."""
    return np.argsort(
        -router.logits(list_array_to_matrix(embeddings, dimensions)),
        axis=1,
        kind="stable",
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["query_id"], [F.col("score"), F.col("vec_id")], k)


def _find_k_nearest(
    query_table: pa.Table, candidates: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return the k nearest candidates for each query.

    Distances are estimated with a matrix product, then recomputed directly for every candidate that could be in the
    top k given its rounding error. That error therefore affects neither the scores nor the order.
    """
    query_ids = query_table["query_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    queries, vectors = (
        list_array_to_matrix(table["embedding"], dimensions).astype(np.float64)
        for table in (query_table, candidates)
    )
    squared_norms = np.square(vectors).sum(axis=1)
    relative_error = 4 * (dimensions + 2) * np.finfo(np.float64).eps
    match_query_ids = [np.zeros(0, np.int64)]
    match_indices = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    for start in range(0, len(queries) if len(candidate_ids) else 0, _QUERY_BATCH_SIZE):
        block = queries[start : start + _QUERY_BATCH_SIZE]
        estimates = squared_norms - 2 * block @ vectors.T
        error_bounds = relative_error * (
            squared_norms + np.square(block).sum(axis=1, keepdims=True)
        )
        # Shortlist k + 1 candidates, since one may be the query's own row.
        kth = min(k, len(candidate_ids) - 1)
        shortlists = (
            estimates - error_bounds
            <= np.partition(estimates + error_bounds, kth, axis=1)[:, kth, None]
        )
        for query_id, query, shortlist in zip(query_ids[start:], block, shortlists):
            indices = np.flatnonzero(shortlist & (candidate_ids != query_id))
            distances = np.sqrt(np.square(vectors[indices] - query).sum(axis=1))
            order = np.lexsort((candidate_ids[indices], distances))[:k]
            match_query_ids.append(np.full(len(order), query_id))
            match_indices.append(indices[order])
            scores.append(distances[order])
    matches = candidates.select(["vec_id", "part"]).take(np.concatenate(match_indices))
    return matches.add_column(
        0, "query_id", [np.concatenate(match_query_ids)]
    ).append_column("score", [np.concatenate(scores)])

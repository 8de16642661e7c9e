"""Avoid all-pairs comparison in large LSH buckets of similar texts, without losing any matches.

A trie node collects many texts for one of two reasons. If they only share a long passage, each has too many
exclusive shingles to match another and is *isolated*. If they are near-duplicates, most are so close to a
centre that their matches with each other need no verification; these form the bucket's *core*.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.llm.blocks import lists, map_text_blocks
from remitflow.llm.documents import DocumentSelection, row_key
from remitflow.llm.lsh_forest import LSHForest, node
from remitflow.llm.shingles import (
    jaccard_matrix,
    majority_shingles,
    shingle_hashes,
    shingle_set,
)
from remitflow.operators.joins import semi_join
from remitflow.sources.scratch import materialize, materialize_with_count


@dataclass(frozen=True)
class CliqueCore:
    """A core in which all pairs of texts match, so matches can be counted directly. Its centre is a shingle set."""

    forest: LSHForest

    def centre(self, texts: Sequence[str]) -> list[str]:
        return majority_shingles(texts, self.forest.shingle_words)

    def holds(self, texts: Sequence[str], centre: Sequence[str]) -> list[bool]:
        """Return whether each text matches every text with as many missing and extra shingles versus the centre."""
        centre_set = set(centre)

        def jaccard_lower_bound(shingles: set[str]) -> float:
            return (len(centre_set) - 2 * len(centre_set - shingles)) / (
                len(centre_set) + 2 * len(shingles - centre_set)
            )

        shingle_words = self.forest.shingle_words
        threshold = self.forest.threshold
        return [
            jaccard_lower_bound(shingle_set(text, shingle_words)) >= threshold
            for text in texts
        ]


@dataclass(frozen=True)
class ConnectedCore:
    """A much larger core, only guaranteed to be in one connected component. Its centre is a text and its matches."""

    forest: LSHForest

    def centre(self, texts: Sequence[str]) -> list[str]:
        adjacency = self._linked(texts, texts)
        return [
            texts[neighbour]
            for neighbour in np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()])
        ]

    def holds(self, texts: Sequence[str], centre: Sequence[str]) -> list[bool]:
        """Return whether each text matches at least one text in the centre."""
        return self._linked(texts, centre).any(axis=1).tolist()

    def _linked(self, texts: Sequence[str], others: Sequence[str]) -> np.ndarray:
        left, right = np.split(np.arange(len(texts) + len(others)), [len(texts)])
        return (
            jaccard_matrix([*texts, *others], left, right, self.forest.shingle_words)
            >= self.forest.threshold
        )


Core = CliqueCore | ConnectedCore


def prune_isolated_leaves(
    leaves: DataFrame, texts: DataFrame, docs: DataFrame, forest: LSHForest, crowd: int
) -> DataFrame:
    """Remove the leaves (row_key, leaf) that provably have no match under their node.

    All texts under nodes with more than ``crowd`` leaves are checked together. An isolated text matches none
    of the other checked texts, so it is kept only under nodes that also contain an unchecked text.
    """
    node_leaves = leaves.withColumn("node", node(forest.least_depth))
    oversized = semi_join(
        node_leaves,
        node_leaves.groupBy("node").count().filter(F.col("count") > crowd),
        ["node"],
    )
    candidates, count = materialize_with_count(
        semi_join(texts.select("first.*", "size"), oversized, ["row_key"]), "examined"
    )
    if not count:
        return leaves

    exclusive_counts = _count_exclusive_shingles(
        DocumentSelection(candidates).inside(docs), forest.shingle_words
    )
    below_threshold = (F.col("size") - F.coalesce("count", F.lit(0))) / F.col(
        "size"
    ) < forest.threshold
    flags = candidates.join(exclusive_counts, "row_key", "left").select(
        "row_key", below_threshold.alias("loner")
    )
    # A text has at most one leaf per tree, so its leaves fit in a single row for the join with its flag.
    leaves_by_text = node_leaves.groupBy("row_key").agg(
        F.collect_list(F.struct("leaf", "node")).alias("leaves")
    )
    leaves_by_text = materialize(
        leaves_by_text.join(flags, "row_key", "left"), "loners"
    )
    is_isolated = F.col("loner")
    node_leaves = leaves_by_text.select("row_key", is_isolated, F.inline("leaves"))
    retained_isolated = semi_join(
        node_leaves.filter(is_isolated),
        node_leaves.filter(is_isolated.isNull()),
        ["node"],
    )
    return materialize(
        node_leaves.filter(~is_isolated.eqNullSafe(True))
        .union(retained_isolated)
        .select(*leaves.columns),
        "branches",
    )


def _count_exclusive_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles exclusive to each text, as (row_key, count). Hash collisions can only lower a count."""

    def hash_shingles(texts: list[str]) -> pa.Array:
        hashes, offsets = shingle_hashes(texts, shingle_words)
        return lists(hashes.view(np.int64), offsets)

    hashes = docs.select(
        row_key().alias("row_key"),
        map_text_blocks(hash_shingles, "array<long>").alias("hashes"),
    )
    shingles = hashes.select("row_key", F.explode_outer("hashes").alias("shingle"))
    key_ranges = shingles.groupBy("shingle").agg(
        F.min("row_key").alias("row_key"), F.max("row_key").alias("last")
    )
    return (
        key_ranges.filter(F.col("row_key") == F.col("last")).groupBy("row_key").count()
    )

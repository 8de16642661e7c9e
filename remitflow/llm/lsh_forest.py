"""An LSH forest of MinHash signatures (Bawa, Condie and Ganesan, 2005).

A signature contains one path per tree, and each path has one byte from each of ``depth`` MinHash values. Two texts
with similarity s match on the first d bytes of a path with probability at least s**d. Each tree is stored as a sorted
list of paths. A trie node corresponds to a prefix, so its leaves form a contiguous range of that list.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.llm.blocks import map_text_blocks, mix_hashes
from remitflow.llm.shingles import shingle_hashes

_SIMILARITY_BANDS = 20


def node(depth: int) -> Column:
    """Return the ancestor node of the ``leaf`` column at the given depth: its tree index and path prefix."""
    return F.substring("leaf", 1, 1 + depth).alias("node")


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest configured by similarity threshold, shingle size, target recall, tree count and depth."""

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999
    trees: int = 32
    depth: int = 10

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.trees <= 256
            and self.shingle_words > 0
            and self.depth > 0
        ):
            raise ValueError(
                "a forest needs a threshold above 0 and up to 1, and 1 to 256 trees of some depth"
            )
        if self.assured_recall(1) < self.target_recall:
            raise ValueError(
                f"{self.trees} trees are too few for this threshold and recall"
            )

    def assured_recall(self, depth: int) -> float:
        """Return the probability that a pair exactly at the threshold collides at this depth in at least one tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    @property
    def least_depth(self) -> int:
        """The largest depth that meets the target recall on any corpus. Shorter prefixes are never needed."""
        return max(
            depth
            for depth in range(1, self.depth + 1)
            if self.assured_recall(depth) >= self.target_recall
        )

    def sketch(self) -> Column:
        """Return a struct column with the text's shingle count (``size``) and MinHash ``signature``."""
        return map_text_blocks(self._sketches, "struct<size: long, signature: binary>")

    def branches(self, texts: DataFrame) -> DataFrame:
        """Return (row_key, leaf) for leaves that share a node at ``least_depth``, plus a few false positives.

        The global sort uses range partitioning, which may split a node across partitions. Each leaf is compared with
        its two neighbours, and leaves at batch boundaries are always kept.
        """
        prefix_length = 1 + self.least_depth

        def filter_colliding_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                prefixes = pc.binary_slice(batch["leaf"], 0, prefix_length)
                same_prefix = pc.equal(prefixes[1:], prefixes[:-1]).to_numpy(
                    zero_copy_only=False
                )
                same_prefix = np.concatenate(([True], same_prefix, [True]))
                yield batch.filter(same_prefix[1:] | same_prefix[:-1])

        paths = (
            F.substring("signature", 1 + tree * self.depth, self.depth)
            for tree in range(self.trees)
        )
        leaves = F.array(
            *(F.concat(F.lit(bytes([tree])), path) for tree, path in enumerate(paths))
        )
        sorted_leaves = texts.select(
            "row_key", F.explode(leaves).alias("leaf")
        ).orderBy("leaf", "row_key")
        return sorted_leaves.mapInArrow(
            filter_colliding_leaves, "row_key long, leaf binary"
        )

    def sufficient_depth(self, probes: DataFrame) -> int:
        """Return the largest depth whose recall on the probe pairs meets the target, but at least ``least_depth``.

        ``probes`` contains the signatures (``one``, ``other``) of pairs that collide at ``least_depth``. Pairs whose
        signature agreement is near or above the threshold serve as a proxy for true matches. The target must be met
        in every similarity band, so that many easy pairs cannot mask a few hard ones. Overall recall must also meet
        it with one extra pair counted as a miss, which guards against small samples.
        """
        compare_udf = F.arrow_udf(
            self._compare, "struct<agreement: double, longest: long>"
        )
        pair_stats = probes.select(compare_udf("one", "other").alias("pair")).select(
            "pair.*"
        )
        std_error = (
            self.threshold * (1 - self.threshold) / (self.trees * self.depth)
        ) ** 0.5
        likely_matches = pair_stats.filter(
            F.col("agreement") >= self.threshold - 4 * std_error
        )
        counts = (
            likely_matches.groupBy(
                F.floor(F.col("agreement") * _SIMILARITY_BANDS), "longest"
            )
            .count()
            .collect()
        )

        def estimate_recall(depth: int) -> float:
            hits, total = Counter(), Counter()
            for band, longest_prefix, n_pairs in counts:
                total[band] += n_pairs
                hits[band] += n_pairs * (longest_prefix >= depth)
            return min(
                [
                    hits.total() / (total.total() + 1),
                    *(hits[band] / total[band] for band in total),
                ]
            )

        depth = self.depth
        while depth > self.least_depth and estimate_recall(depth) < self.target_recall:
            depth -= 1
        return depth

    def _sketches(self, texts: Sequence[str]) -> pa.StructArray:
        hashes, offsets = shingle_hashes(texts, self.shingle_words)
        hashes = hashes.astype(np.uint32) | 1
        multipliers = (
            mix_hashes(
                np.arange(1, 1 + self.trees * self.depth, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        permuted = np.empty_like(hashes)
        minhashes = np.empty((len(multipliers), len(texts)), np.uint32)
        for multiplier, minhash_row in zip(multipliers, minhashes):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted),
                offsets[:-1],
                out=minhash_row,
            )
        signatures = [
            row.tobytes()
            for row in mix_hashes(minhashes.T.astype(np.uint64)).astype(np.uint8)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(offsets)), pa.array(signatures)], ["size", "signature"]
        )

    def _compare(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return each signature pair's fraction of matching bytes and longest common prefix length in any tree."""
        left_bytes, right_bytes = (
            np.frombuffer(b"".join(side.to_pylist()), np.uint8)
            for side in (left, right)
        )
        equal = (left_bytes == right_bytes).reshape(len(left), self.trees, self.depth)
        longest_prefix = (
            np.logical_and.accumulate(equal, axis=2).sum(axis=2).max(axis=1)
        )
        return pa.StructArray.from_arrays(
            [equal.mean(axis=(1, 2)), longest_prefix], ["agreement", "longest"]
        )

"""Match each set to a similar set. Sets are represented as distinct (owner, item) rows.

Potentially similar sets share a bucket. Each set is first compared with two representatives per bucket,
which matches small sets and clusters of near-duplicates in linear time. Only unmatched sets are then
compared with every set in their buckets. Candidates are pruned by a bitmask upper bound, and their exact
similarity is computed with a join, so a large set is never collected into a single row.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.operators.joins import join_summary, semi_join, anti_join
from remitflow.operators.ranking import argmax, max_row_per_key
from remitflow.operators.set_signatures import (
    bands_needed,
    min_hash_buckets,
    rare_item_buckets,
)
from remitflow.sources.scratch import materialize

_MASKS = [f"mask{word}" for word in range(4)]
# Set-level metadata, kept as flat columns because a struct would be unpacked for every pair.
_SUMMARY = ["owner", "size", *_MASKS]


@dataclass(frozen=True)
class SignatureConfig:
    """Bucketing parameters. Wider signatures produce more rows but keep buckets small as the number of sets grows."""

    # Prefix filtering: a pair is always found if either set has at most small_set items.
    # Each bucket key combines up to rare_items items.
    small_set: int = 16
    rare_items: int = 3
    # MinHash LSH: any other pair at or above the threshold is found with probability >= recall.
    hashes_per_band: int = 4
    recall: float = 0.96


def find_similar_sets(
    members: DataFrame,
    threshold: float,
    min_size: int = 1,
    config: SignatureConfig = SignatureConfig(),
) -> DataFrame:
    """Return at most one (owner, partner, similarity) row per owner, with exact Jaccard similarity >= threshold.

    The search strategy depends only on the arguments, not on the number of sets or candidates.
    """
    members = materialize(members, "members")
    sets = materialize(
        _summarize_sets(members).filter(F.col("size") >= min_size), "sets"
    )
    buckets = materialize(
        _assign_buckets(members, sets, threshold, min_size, config), "buckets"
    )

    def add_verified_matches(existing: DataFrame, pairs: DataFrame) -> DataFrame:
        return existing.unionByName(
            anti_join(
                _select_best_matches(pairs, members, threshold), existing, ["owner"]
            )
        )

    all_buckets = buckets.unionByName(sets.withColumnRenamed("fingerprint", "bucket"))
    representative_pairs = _likely(
        join_summary(
            all_buckets, _select_bucket_representatives(all_buckets), ["bucket"]
        ),
        threshold,
    )
    matches = materialize(
        _select_best_matches(
            _select_top_candidates(representative_pairs), members, threshold
        ),
        "partners",
    )

    remaining_pairs = anti_join(buckets, matches, ["owner"]).join(
        _as_partners(buckets), "bucket"
    )
    candidates = materialize(_likely(remaining_pairs, threshold), "candidates")
    # One match is enough, so a set's other candidates are verified only if its top candidate fails.
    matches = materialize(
        add_verified_matches(matches, _select_top_candidates(candidates)), "partners"
    )
    return add_verified_matches(
        matches, anti_join(candidates, matches, ["owner"]).distinct()
    )


def _summarize_sets(members: DataFrame) -> DataFrame:
    """Compute each set's size, a bitmask with each item hashed to a bit, and a fingerprint shared by identical sets."""
    bit_index = F.pmod(F.xxhash64("item"), F.lit(64 * len(_MASKS))).cast("int")
    word_index = F.shiftright(bit_index, 6)
    item_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    return members.groupBy("owner").agg(
        F.count("*").alias("size"),
        *(
            F.bit_or(F.when(word_index == i, item_mask).otherwise(0)).alias(name)
            for i, name in enumerate(_MASKS)
        ),
        F.bit_xor(F.xxhash64("item")).alias("fingerprint"),
    )


def _assign_buckets(
    members: DataFrame,
    sets: DataFrame,
    threshold: float,
    min_size: int,
    config: SignatureConfig,
) -> DataFrame:
    """Deduplicate sets and assign them to buckets. Identical sets are matched separately by fingerprint."""
    distinct_sets = max_row_per_key(sets, ["fingerprint"], _SUMMARY).select(*_SUMMARY)
    items = join_summary(members, distinct_sets, ["owner"])
    size = F.col("size")
    prefix_input = items.filter(size <= config.small_set / threshold)
    lsh_input = items.filter(size > config.small_set)
    prefix_buckets = rare_item_buckets(
        prefix_input, threshold, min_size, config.rare_items
    )
    num_bands = bands_needed(config.hashes_per_band, threshold, config.recall)
    return prefix_buckets.unionByName(
        min_hash_buckets(lsh_input, config.hashes_per_band, num_bands)
    )


def _as_partners(buckets: DataFrame) -> DataFrame:
    partner_cols = (F.col(name).alias(f"partner_{name}") for name in ("size", *_MASKS))
    return buckets.select("bucket", F.col("owner").alias("partner"), *partner_cols)


def _select_bucket_representatives(buckets: DataFrame) -> DataFrame:
    """Select the smallest set (the easiest to match) and a pseudorandom set from each bucket with multiple sets."""
    smallest, sampled = (
        F.min(F.struct(sort_key.alias("order"), *_SUMMARY))
        for sort_key in (F.col("size"), F.xxhash64("owner", "bucket"))
    )
    representatives = buckets.groupBy("bucket").agg(
        F.count("*").alias("sets"), F.array(smallest, sampled).alias("leaders")
    )
    return _as_partners(
        representatives.filter(F.col("sets") > 1).select("bucket", F.inline("leaders"))
    )


def _likely(candidates: DataFrame, threshold: float) -> DataFrame:
    """Keep pairs whose Jaccard upper ``bound`` meets the threshold. Each differing mask bit implies a differing item."""
    hamming_distance = reduce(
        add,
        (
            F.bit_count(F.col(name).bitwiseXOR(F.col(f"partner_{name}")))
            for name in _MASKS
        ),
    )
    owner_size = F.col("size")
    partner_size = F.col("partner_size")
    min_difference = F.greatest(hamming_distance, F.abs(owner_size - partner_size))
    total_size = owner_size + partner_size
    upper_bound = (total_size - min_difference) / (total_size + min_difference)
    filtered_pairs = candidates.filter(
        (upper_bound >= threshold) & (F.col("owner") != F.col("partner"))
    )
    return filtered_pairs.select(
        "owner", "partner", total_size.alias("sizes"), upper_bound.alias("bound")
    )


def _select_top_candidates(pairs: DataFrame) -> DataFrame:
    return max_row_per_key(pairs, ["owner"], ["bound", "partner", "sizes"])


def _select_best_matches(
    pairs: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Return each set's best match that meets the threshold. Pairs must be distinct and apply in both directions."""
    owner_items = join_summary(pairs, members, ["owner"])
    reversed_pair = F.struct(
        F.col("partner").alias("owner"), F.col("owner").alias("partner")
    )
    best_match = argmax(F.col("similarity"), F.col("partner"))
    return (
        semi_join(
            owner_items,
            members.withColumnRenamed("owner", "partner"),
            ["partner", "item"],
        )
        .groupBy("owner", "partner", "sizes")
        .agg((F.count("*") / (F.col("sizes") - F.count("*"))).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
        .select(
            F.inline(F.array(F.struct("owner", "partner"), reversed_pair)), "similarity"
        )
        .groupBy("owner")
        .agg(best_match.label.alias("partner"), best_match.value.alias("similarity"))
    )

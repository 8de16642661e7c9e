"""Compute exact set overlaps from distinct (owner, item) rows.

Owner pairs are found by a self-join on item, so an item with d owners produces d*d comparisons.
Prefix filtering (Chaudhuri et al., 2006) reduces this cost. With items ranked by frequency, if two
sets share t items, the rarest shared item is not among the t - 1 most frequent items of either set.
Each set can therefore defer up to t - 1 hot items: they are excluded from candidate generation
and checked afterwards for the candidate pairs only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.operators.joins import join_summary, semi_join, anti_join
from remitflow.operators.partitions import spread
from remitflow.operators.ranking import top_per_group
from remitflow.sources.scratch import materialize

# Items with more owners than this are hot: they are deferred if possible, or else split into tiles of this width.
TILE_WIDTH = 256
_PAIR_KEY = ["owner_a", "owner_b"]


def overlapping_pairs(
    members: DataFrame, at_least: int, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Return (owner_a, owner_b, shared, size_a, size_b) for owner pairs a < b sharing ``at_least`` or more items."""
    members = materialize(members, "members")
    set_sizes = (
        members.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= at_least)
    )
    members = semi_join(members, set_sizes, ["owner"])
    item_frequencies = (
        members.groupBy("item")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    members = materialize(join_summary(members, item_frequencies, ["item"]), "members")

    hot_members = members.filter(F.col("crowd") > tile_width)
    if hot_members.isEmpty():
        pairs = _count_shared(members, tile_width)
    else:
        deferred = top_per_group(
            hot_members, ["owner"], [F.desc("crowd"), F.desc("item")], at_least - 1
        )
        deferred = materialize(deferred.select("owner", "item"), "held")
        pairs = _add_deferred_overlap(
            _count_shared(anti_join(members, deferred, deferred.columns), tile_width),
            deferred,
            hot_members,
        )

    pairs = pairs.filter(F.col("shared") >= at_least)
    for side in "ab":
        pairs = join_summary(
            pairs, set_sizes.toDF(f"owner_{side}", f"size_{side}"), [f"owner_{side}"]
        )
    return pairs


def _count_shared(members: DataFrame, tile_width: int) -> DataFrame:
    """Count shared items per owner pair, using a tiled self-join to split hot items across tasks."""
    num_buckets = F.ceil(F.col("crowd") / tile_width)
    bucket = F.pmod(F.xxhash64("owner"), num_buckets)

    def build_join_side(owner_col: str, bucket_col: str, replica_col: str) -> DataFrame:
        all_buckets = F.explode(F.sequence(F.lit(0).cast("long"), num_buckets - 1))
        tiled = members.select(
            F.col("owner").alias(owner_col),
            "item",
            bucket.alias(bucket_col),
            all_buckets.alias(replica_col),
        )
        return spread(tiled, "item", "row", "column")

    left = build_join_side("owner_a", "row", "column")
    right = build_join_side("owner_b", "column", "row")
    joined = left.join(right.hint("merge"), ["item", "row", "column"])
    return (
        joined.filter(F.col("owner_a") < F.col("owner_b"))
        .groupBy(*_PAIR_KEY)
        .agg(F.count("*").alias("shared"))
    )


def _add_deferred_overlap(
    pairs: DataFrame, deferred: DataFrame, hot_members: DataFrame
) -> DataFrame:
    """Update each pair's overlap count with the shared items that either owner deferred."""
    pairs = materialize(pairs, "pairs")
    deferred_by_owner = deferred.groupBy("owner").agg(F.collect_list("item"))

    def get_deferred_items(owner_col: str) -> Column:
        return F.coalesce(f"held_by_{owner_col}", F.array())

    candidates = pairs
    for owner_col in _PAIR_KEY:
        candidates = join_summary(
            candidates,
            deferred_by_owner.toDF(owner_col, f"held_by_{owner_col}"),
            [owner_col],
            "left",
        )
    candidates = candidates.select(
        *_PAIR_KEY,
        F.explode(F.array_union(*map(get_deferred_items, _PAIR_KEY))).alias("item"),
    )
    for owner_col in _PAIR_KEY:
        candidates = semi_join(
            candidates,
            hot_members.withColumnRenamed("owner", owner_col),
            [owner_col, "item"],
        )
    deferred_matches = candidates.select(*_PAIR_KEY, F.lit(1).alias("shared"))
    return (
        pairs.unionByName(deferred_matches)
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("shared").alias("shared"))
    )

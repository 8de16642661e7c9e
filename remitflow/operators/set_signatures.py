"""Blocking for set similarity joins: only sets that share a bucket need to be compared.

Both bucketing functions take one row per ``owner`` and ``item``, with the set's ``size`` and any other
set-level metadata columns, and return the set-level columns once for each ``bucket`` of the set.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.operators.joins import join_summary
from remitflow.operators.partitions import spread

_ITEMS_PER_TASK = 10_000
# Tolerance that stops floating-point error from rounding an integer product up to the next integer.
_ROUNDING_SLACK = 1e-9


def rare_item_buckets(
    members: DataFrame, threshold: float, min_size: int, width: int
) -> DataFrame:
    """Bucket sets of bounded size by each combination of ``width`` rare items (prefix filtering, Wang et al., 2012).

    If two sets share n items, the w rarest shared items are not among either set's n - w most frequent items.
    Similar sets therefore always share a bucket, and very frequent items are rarely used. A set small enough to match
    on fewer than ``width`` items also gets buckets for shorter combinations, shared only with similarly small sets.
    """
    size = F.col("size")
    metadata_cols = _set_metadata_columns(members)
    min_overlap = F.greatest(
        threshold * size, threshold * (size + min_size) / (1 + threshold)
    )
    min_overlap = F.ceil(min_overlap - _ROUNDING_SLACK)
    items_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", F.xxhash64("item").alias("item")))
    )["item"]
    combinations = (
        spread(
            join_summary(members, members.groupBy("item").count(), ["item"]), "owner"
        )
        .groupBy(*metadata_cols)
        .agg(items_by_frequency.alias("items"))
        .withColumn(
            "width",
            F.explode(F.sequence(F.least(min_overlap, F.lit(width)), F.lit(width))),
        )
        .withColumn(
            "items",
            F.slice("items", 1, (size - min_overlap + F.col("width")).cast("int")),
        )
        .withColumn("bucket", F.lit(0))
    )
    for depth in range(width):
        remaining_items = F.when(F.col("width") > depth, F.col("items")).otherwise(
            F.lit([0])
        )
        combinations = combinations.select(
            "*", F.posexplode(remaining_items).alias("place", "item")
        ).select(
            *metadata_cols,
            "width",
            F.slice("items", F.col("place") + 2, F.size("items")).alias("items"),
            F.xxhash64("bucket", "item").alias("bucket"),
        )
    return combinations.select(*metadata_cols, "bucket")


def min_hash_buckets(
    members: DataFrame, hashes_per_band: int, num_bands: int
) -> DataFrame:
    """Assign one MinHash LSH bucket per band to sets of any size.

    Sets with Jaccard similarity s collide in each band with probability s ** hashes_per_band.
    """
    metadata_cols = _set_metadata_columns(members)
    items = members.withColumn("item", F.xxhash64("item"))
    # Co-locate each set's items so its minimum hashes are aggregated before the next shuffle.
    items = items.withColumn(
        "part", F.pmod("item", F.ceil(F.col("size") / _ITEMS_PER_TASK))
    )
    min_hashes = (
        F.min(F.xxhash64("item", "band", F.lit(seed)))
        for seed in range(hashes_per_band)
    )
    return (
        spread(items, "owner", "part")
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1))))
        .groupBy(*metadata_cols, "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )


def bands_needed(hashes_per_band: int, threshold: float, recall: float) -> int:
    """Return the number of LSH bands needed to reach the target recall for pairs at the similarity threshold."""
    collision_prob = threshold**hashes_per_band
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    )


def _set_metadata_columns(members: DataFrame) -> list[str]:
    return [name for name in members.columns if name != "item"]

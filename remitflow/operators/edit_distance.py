"""Find all pairs of names within a small edit distance without a cross join.

Names within distance d become equal after at most d deletions from each, so short names are joined on
their deletion variants. Unlike segments, these remain selective when thousands of company names share
a suffix. Long names have too many variants and are joined on segments instead: d edits leave at least
one of d + 1 segments intact (Li et al., "Pass-Join", 2011). Neither strategy has false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.operators.partitions import spread

LONG_NAME = 100


def find_similar_name_pairs(
    names: DataFrame, max_distance: int, long_name_threshold: int = LONG_NAME
) -> DataFrame:
    """Return (name_a, name_b, distance) for pairs a < b of distinct ``name`` values within ``max_distance``."""
    names = spread(names.select("name"), "name")
    length = F.length("name")
    variants = _deletion_variants(
        names.filter(length < long_name_threshold + max_distance), max_distance
    )
    long_names = names.filter(length >= long_name_threshold)
    segment_pairs = _candidate_pairs(
        _pieces(long_names, max_distance, 0),
        _pieces(long_names, max_distance, max_distance),
    )
    return (
        _candidate_pairs(variants, variants)
        .unionByName(segment_pairs)
        .distinct()
        .withColumn("distance", F.levenshtein("name_a", "name_b", max_distance))
        .filter(F.col("distance") >= 0)
    )


def _candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    # Force a sort-merge join: the planner underestimates exploded row counts and might otherwise broadcast.
    joined = left.toDF("name_a", "signature").join(
        right.toDF("name_b", "signature").hint("merge"), "signature"
    )
    return joined.filter(F.col("name_a") < F.col("name_b")).drop("signature")


def _deletion_variants(names: DataFrame, max_deletions: int) -> DataFrame:
    """Return (name, hash) for every variant formed by deleting up to ``max_deletions`` characters."""
    variant, position = F.col("rest"), F.col("at")
    variants = names.withColumns({"rest": F.col("name"), "at": F.length("name") + 1})
    for _ in range(max_deletions):
        # Delete in descending position order so each combination is generated once; position 0 is a no-op.
        variants = variants.withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.greatest(position - 1, F.lit(0))))
        )
        variants = variants.withColumn(
            "rest",
            F.concat(F.left(variant, position - 1), F.substr(variant, position + 1)),
        )
    return variants.select("name", F.xxhash64(variant))


def _pieces(names: DataFrame, max_distance: int, max_offset: int) -> DataFrame:
    """Return (name, hash) for each segment, for every length difference and position shift within ``max_offset``."""
    num_segments = max_distance + 1
    offsets = F.explode(F.sequence(F.lit(-max_offset), F.lit(max_offset)))

    def get_boundary(segment_index: Column) -> Column:
        return F.floor(F.col("length") * segment_index / num_segments).cast("int")

    start = get_boundary(F.col("piece"))
    end = get_boundary(F.col("piece") + 1)
    return (
        names.withColumn("stretch", offsets)
        .withColumn("shift", offsets)
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(num_segments - 1))))
        .withColumn("length", F.length("name") + F.col("stretch"))
        .select(
            "name",
            F.xxhash64(
                "length",
                "piece",
                F.substr("name", start + F.col("shift") + 1, end - start),
            ),
        )
    )

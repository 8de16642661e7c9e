"""Recommend the payers most likely to start paying each physician."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions.text import filled
from remitflow.models.features import SCORED_YEAR, paid_before, specialty_field
from remitflow.operators.joins import join_summary
from remitflow.operators.partitions import spread
from remitflow.operators.ranking import argmax, top_per_group
from remitflow.sources.scratch import materialize

_LINK_KEY = ["physician_id", "payer"]
# Sentinel field for the ranking across all physicians. Real fields are never empty.
_GLOBAL_FIELD = ""
_RANKS_PER_ROW = 1000
_NUM_TIE_BUCKETS = 1024


def next_payers(payments: DataFrame, k: int = 5, year: int = SCORED_YEAR) -> DataFrame:
    """Rank the top k new payers for each physician, based on payments made before ``year``.

    Payers tend to target specific specialty fields, so candidates are ranked by how many physicians they
    pay in the same field, falling back to the global ranking. For a physician with d existing payers,
    the top d + k entries of a ranking always contain k new ones, so only those entries are joined.
    """
    history = payments.filter(filled(*_LINK_KEY) & paid_before(year))
    links = materialize(
        history.select(*_LINK_KEY, specialty_field().alias("field")).distinct(), "links"
    )
    physicians = materialize(_build_physician_profiles(links, k), "physicians")
    payer_rankings = materialize(_rank_payers_by_field(links, physicians), "lists")

    # Fall back to the global ranking only when the field's ranking may be too short.
    ranking_sizes = materialize(
        payer_rankings.groupBy("field").agg(F.count("*").alias("length")), "lists"
    )
    fields_with_fallback = F.array_compact(F.array("field", F.lit(_GLOBAL_FIELD)))
    lookup_fields = F.when(
        F.col("length") >= F.col("needed"), F.array("field")
    ).otherwise(fields_with_fallback)
    # Chunk the rank range so that physicians with many payers are processed by multiple tasks.
    rank_chunks = join_summary(physicians, ranking_sizes, ["field"], "left").withColumn(
        "first", F.explode(F.sequence(F.lit(1), "needed", F.lit(_RANKS_PER_ROW)))
    )
    rank_lookups = (
        spread(rank_chunks, "physician_id", "first")
        .withColumn("field", F.explode(lookup_fields))
        .withColumn(
            "place",
            F.explode(
                F.sequence(
                    "first", F.least("needed", F.col("first") + _RANKS_PER_ROW - 1)
                )
            ),
        )
    )
    preference = F.col("place") + F.when(
        F.col("field") == _GLOBAL_FIELD, F.col("needed")
    ).otherwise(0)
    candidates = (
        join_summary(rank_lookups, payer_rankings, ["field", "place"])
        .groupBy(*_LINK_KEY)
        .agg(F.min(preference).alias("preference"))
    )
    top_payers = top_per_group(
        candidates.join(links, _LINK_KEY, "left_anti"),
        ["physician_id"],
        [F.col("preference")],
        k,
    )
    return top_payers.select("physician_id", "rank", "payer")


def _build_physician_profiles(links: DataFrame, k: int) -> DataFrame:
    """Return each physician's ``field`` (the one reported by the most payers) and ranking depth (``needed``)."""
    field = argmax(F.col("count"), F.col("field")).label.alias("field")
    ranking_depth = (F.sum("count") + k).cast("int").alias("needed")
    return (
        links.groupBy("physician_id", "field")
        .count()
        .groupBy("physician_id")
        .agg(field, ranking_depth)
    )


def _rank_payers_by_field(links: DataFrame, physicians: DataFrame) -> DataFrame:
    """Rank payers by the number of physicians paid, per field and globally, with the rank in ``place``.

    To avoid sorting an entire ranking in one task, tied payers are hashed into buckets. Rows are numbered
    within each bucket, then offset by the cumulative size of the preceding buckets.
    """
    payer_counts = (
        join_summary(links.drop("field"), physicians, ["physician_id"])
        .withColumn("field", F.explode(F.array("field", F.lit(_GLOBAL_FIELD))))
        .filter(F.col("field").isNotNull())
        .groupBy("field", "payer")
        .agg(F.count("*").alias("paid"))
        .withColumn("lot", F.pmod(F.xxhash64("payer"), F.lit(_NUM_TIE_BUCKETS)))
    )
    bucket_key = ["field", "paid", "lot"]
    running_count = F.sum("count").over(
        Window.partitionBy("field").orderBy(F.desc("paid"), "lot")
    )
    offsets = (
        payer_counts.groupBy(*bucket_key)
        .count()
        .select(*bucket_key, (running_count - F.col("count")).alias("before"))
    )
    numbered = payer_counts.withColumn(
        "within", F.row_number().over(Window.partitionBy(*bucket_key).orderBy("payer"))
    )
    return numbered.join(offsets, bucket_key).select(
        "field", (F.col("before") + F.col("within")).alias("place"), "payer"
    )

"""Score anomalies in each physician's payments relative to their peers, to prioritize audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.functions.text import filled
from remitflow.models.features import amount_bucket, most_frequent_physician_fields
from remitflow.operators.joins import join_summary
from remitflow.operators.ranking import argmax
from remitflow.sources.scratch import materialize

FACETS = ("payer", "nature", "amount")
# Additive smoothing keeps the divergence large but finite for values that no peer has.
_PSEUDO_COUNT = 0.5
# Floor on the standard deviation, so groups with near-zero variance do not produce inflated z-scores.
_MIN_SPREAD = 0.05


def score_physician_anomalies(payments: DataFrame) -> DataFrame:
    """Score each physician's payer, payment nature and amount distributions against peers in the same field.

    A facet's score is the Kullback-Leibler divergence of the physician's distribution from their peers',
    expressed as a z-score among physicians with similar payment counts, because small samples
    inflate the divergence. ``score`` is the L2 norm of the positive facet scores,
    and ``main_reason`` is the highest-scoring facet.
    """
    divergences = materialize(
        _compute_kl_divergences(_count_facet_values(payments)), "divergences"
    )
    cohort_key = ["facet", "activity"]
    divergences = divergences.withColumn("activity", F.floor(F.log2("cnt")))
    cohort_stats = divergences.groupBy(*cohort_key).agg(
        F.avg("divergence").alias("mean"), F.stddev_pop("divergence").alias("spread")
    )
    z_score, facet = F.col("z"), F.col("facet")
    return (
        join_summary(divergences, cohort_stats, cohort_key)
        .withColumn(
            "z",
            (F.col("divergence") - F.col("mean"))
            / F.greatest("spread", F.lit(_MIN_SPREAD)),
        )
        .groupBy("physician_id", "field", "cnt")
        .agg(
            *(
                F.max(F.when(facet == name, z_score)).alias(f"{name}_score")
                for name in FACETS
            ),
            F.sqrt(F.sum(F.when(z_score > 0, z_score * z_score).otherwise(0.0))).alias(
                "score"
            ),
            argmax(z_score, facet).label.alias("main_reason"),
        )
    )


def _count_facet_values(payments: DataFrame) -> DataFrame:
    """Count payments per physician, facet and value, with the count in ``own``."""
    valid_payments = payments.filter(filled("physician_id"))
    with_facets = valid_payments.withColumns(
        {
            "nature": F.col("nature_of_payment"),
            "amount": amount_bucket(F.col("amount"), 0.5),
        }
    )
    grouped = with_facets.unpivot(
        "physician_id", list(FACETS), "facet", "value"
    ).groupBy("physician_id", "facet", "value")
    facet_counts = join_summary(
        grouped.agg(F.count("*").alias("own")),
        most_frequent_physician_fields(valid_payments),
        ["physician_id"],
    )
    return materialize(facet_counts, "mixes")


def _compute_kl_divergences(facet_counts: DataFrame) -> DataFrame:
    own_count, own_total = F.col("own"), F.col("cnt")
    value_totals = materialize(
        facet_counts.groupBy("field", "facet", "value").agg(
            F.sum(own_count).alias("with_value")
        ),
        "values",
    )
    field_totals = value_totals.groupBy("field", "facet").agg(
        F.sum("with_value").alias("in_field")
    )
    peer_count = F.col("with_value") - own_count + _PSEUDO_COUNT
    log_ratios = (
        join_summary(facet_counts, value_totals, ["field", "facet", "value"])
        .groupBy("physician_id", "field", "facet")
        .agg(
            F.sum(own_count).alias("cnt"),
            F.sum(own_count * F.log(own_count / peer_count)).alias("logs"),
        )
    )
    # The log ratios above use raw counts; the second term normalizes them to probabilities.
    divergence = F.col("logs") / own_total + F.log(
        (F.col("in_field") - own_total + _PSEUDO_COUNT) / own_total
    )
    return join_summary(log_ratios, field_totals, ["field", "facet"]).select(
        "physician_id",
        "field",
        "facet",
        own_total,
        F.greatest(divergence, F.lit(0.0)).alias("divergence"),
    )

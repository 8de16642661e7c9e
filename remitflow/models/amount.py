"""Predict expected payment amounts for outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.functions.amounts import is_positive
from remitflow.models.features import SCORED_YEAR, paid_before
from remitflow.operators.joins import join_summary
from remitflow.sources.scratch import materialize

# Factors in fitting order, each mapped to the payment count at which its effect is shrunk by half.
SHRINKAGE = {"nature_of_payment": 0.5, "payer": 10.0}
# Prevents exp() from overflowing, or underflowing to zero.
_MAX_LOG = 700.0


def expected_amounts(payments: DataFrame, year: int = SCORED_YEAR) -> DataFrame:
    """Train on positive amounts paid before ``year`` and predict ``expected_amount`` for all other payments.

    The log amount is modelled as the global mean plus a nature-of-payment effect and a payer effect.
    Payments are aggregated by nature and payer in one pass, and the fit reads only those aggregates.
    """
    amount = F.col("amount")
    is_training = amount.isNotNull() & is_positive(amount) & paid_before(year)
    training_groups = payments.filter(is_training).groupBy(*SHRINKAGE)
    stats_df = materialize(
        training_groups.agg(
            F.count("*").alias("n"), F.sum(F.log(amount)).alias("logs")
        ),
        "cells",
    )
    mean = F.lit(stats_df.agg(F.sum("logs") / F.sum("n")).first()[0]).cast("double")

    stats_df = stats_df.withColumn("fitted", mean)
    scoring_df = payments.filter(~is_training).withColumn("fitted", mean)
    for factor, shrinkage in SHRINKAGE.items():
        effect = F.sum(F.col("logs") - F.col("n") * F.col("fitted")) / (
            F.sum("n") + shrinkage
        )
        effects_df = materialize(
            stats_df.groupBy(factor).agg(effect.alias("effect")), "effects"
        )
        stats_df = _with_effect(stats_df, effects_df, factor)
        scoring_df = _with_effect(scoring_df, effects_df, factor)
    fitted = F.col("fitted")
    clipped = F.when(F.abs(fitted) > _MAX_LOG, F.sign(fitted) * _MAX_LOG).otherwise(
        fitted
    )
    return scoring_df.select("_id", amount, F.exp(clipped).alias("expected_amount"))


def _with_effect(df: DataFrame, effects_df: DataFrame, factor: str) -> DataFrame:
    fitted = F.col("fitted") + F.coalesce("effect", F.lit(0.0))
    return (
        join_summary(df, effects_df, [factor], "left")
        .withColumn("fitted", fitted)
        .drop("effect")
    )

"""Approximate aggregates based on bounded-size sketches, and reproducible audit sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.amounts import is_finite
from remitflow.functions.dates import format_month, month_index
from remitflow.functions.text import filled, null_if_empty
from remitflow.operators.columns import filter_dated_payments
from remitflow.operators.joins import join_summary
from remitflow.operators.ranking import top_per_group
from remitflow.sources.scratch import materialize

# HyperLogLog with 2^13 registers: at most 8 KB per sketch, with a standard error of about 1.2%.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_physicians_per_payer(payments: DataFrame) -> DataFrame:
    """Return each payer's exact payment count and approximate distinct physician count."""
    physician_count = F.hll_sketch_estimate(_physician_sketch()).alias("physicians")
    return payments.groupBy("payer").agg(F.count("*").alias("cnt"), physician_count)


def build_monthly_sketches(payments: DataFrame) -> DataFrame:
    """Compute the payment count and an HLL sketch of physician ids per specialty and month.

    The result is the input to ``estimate_rolling_physician_counts``.
    """
    return (
        filter_dated_payments(
            payments.filter(filled("physician_id", "physician_specialty"))
        )
        .groupBy("physician_specialty", month_index(F.col("paid_on")).alias("month"))
        .agg(F.count("*").alias("cnt"), _physician_sketch().alias("sketch"))
    )


def estimate_rolling_physician_counts(
    sketches: DataFrame, window_months: int = 12
) -> DataFrame:
    """Estimate distinct physicians over a rolling window, using only the output of ``build_monthly_sketches``."""
    month_offset = F.col("age")
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_months - 1)))
        )
        .groupBy(
            "physician_specialty", (F.col("month") + month_offset).alias("pay_month")
        )
        .agg(
            F.sum(F.when(month_offset == 0, F.col("cnt"))).alias("cnt"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("physicians"),
        )
        .filter(F.col("cnt").isNotNull())
        .withColumn("pay_month", format_month(F.col("pay_month")))
    )


def estimate_amount_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of finite amounts for each nature of payment."""
    estimates = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        payments.filter(is_finite(F.col("amount")))
        .groupBy("nature_of_payment")
        .agg(
            F.count("*").alias("cnt"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES))
        )
    )


def draw_stratified_sample(
    payments: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` payments per nature of payment, weighted to represent the full stratum.

    Each payment's random score is a hash of the seed and its key, so the sample is independent of row order and
    partitioning. The lowest scores are selected, and only those below a conservative threshold are sorted (Meng, 2013).
    """
    nature_col = "nature_of_payment"
    stratum_size = F.col("count")
    counts = materialize(payments.groupBy(nature_col).count(), "counts")
    random_score = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), "_id"), 11) / 2.0**53
    )
    # The probability that fewer than ``sample_size`` scores fall below this threshold is less than 1e-40.
    candidates = join_summary(payments, counts, [nature_col]).filter(
        random_score < (2 * sample_size + 200) / stratum_size
    )
    sampled = top_per_group(
        candidates, [nature_col], [random_score, F.col("_id")], sample_size
    )
    return sampled.select(
        "_id",
        nature_col,
        "amount",
        (stratum_size / F.least(stratum_size, F.lit(sample_size))).alias("weight"),
    )


def _physician_sketch() -> Column:
    return F.hll_sketch_agg(null_if_empty(F.col("physician_id")), SKETCH_BITS)

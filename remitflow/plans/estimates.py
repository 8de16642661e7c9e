"""Approximate aggregations and sampling."""

from pyspark.sql import DataFrame, SparkSession

from remitflow.analytics import estimates
from remitflow.sources import datasets
from remitflow.sources.scratch import output_folder, save


def approx_physicians_per_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct physicians per payer."""
    return estimates.estimate_physicians_per_payer(datasets.payments(spark, data_dir))


def approx_trailing_reach(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate the number of distinct physicians paid per specialty over a rolling 12-month window.

    Estimates come from monthly sketches stored in ``out``, which can be reused for any other range of months.
    """
    sketches = estimates.build_monthly_sketches(datasets.payments(spark, data_dir))
    return estimates.estimate_rolling_physician_counts(
        save(sketches, output_folder(spark, out, "sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts for each nature of payment."""
    return estimates.estimate_amount_quantiles(datasets.payments(spark, data_dir))


def audit_sample_by_nature(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted random sample stratified by nature of payment, with equal size per stratum."""
    return estimates.draw_stratified_sample(
        datasets.payments(spark, data_dir), size, seed
    )

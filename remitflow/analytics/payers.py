"""Payer spending trends, physician retention and market concentration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions.amounts import round_to_cents, is_positive
from remitflow.functions.dates import format_month, month_index
from remitflow.functions.text import filled
from remitflow.operators.columns import filter_dated_payments
from remitflow.operators.ranking import argmax


def compute_monthly_trend(payments: DataFrame) -> DataFrame:
    """Compute monthly totals per payer, with prior-month, same-month-last-year and trailing 12-month totals."""

    def sum_over_months(start_offset: int, end_offset: int) -> Column:
        return F.sum("total").over(
            Window.partitionBy("payer")
            .orderBy("month")
            .rangeBetween(start_offset, end_offset)
        )

    return (
        filter_dated_payments(
            payments.filter(filled("payer") & F.col("amount").isNotNull())
        )
        .groupBy("payer", month_index(F.col("paid_on")).alias("month"))
        .agg(F.count("*").alias("cnt"), F.sum("amount").alias("total"))
        .select(
            "payer",
            format_month(F.col("month")).alias("pay_month"),
            "cnt",
            "total",
            sum_over_months(-1, -1).alias("prior_month_total"),
            sum_over_months(-12, -12).alias("prior_year_total"),
            sum_over_months(-11, 0).alias("trailing_total"),
        )
    )


def compute_retention(payments: DataFrame) -> DataFrame:
    """Count retained, new and churned physicians per payer and year, relative to the prior year."""
    paid_current_year = F.col("paid_now")
    paid_prior_year = F.col("paid_before")
    # Explode each payment into its own year and the following year to avoid a self-join.
    return (
        filter_dated_payments(payments.filter(filled("physician_id", "payer")))
        .withColumn("years_ago", F.explode(F.lit([0, 1])))
        .groupBy(
            "payer",
            "physician_id",
            (F.year("paid_on") + F.col("years_ago")).alias("pay_year"),
        )
        .agg(
            (F.min("years_ago") == 0).alias("paid_now"),
            (F.max("years_ago") == 1).alias("paid_before"),
        )
        .groupBy("payer", "pay_year")
        .agg(
            F.count_if(paid_current_year).alias("physicians"),
            F.count_if(paid_current_year & paid_prior_year).alias("kept"),
            F.count_if(~paid_prior_year).alias("gained"),
            F.count_if(~paid_current_year).alias("lost"),
        )
        .filter(F.col("physicians") > 0)
    )


def concentration(payments: DataFrame) -> DataFrame:
    """Compute the top payer's share of spending and the Herfindahl index (sum of squared shares) per specialty."""
    payer_total = F.col("paid")
    top_payer = argmax(round_to_cents(payer_total), F.col("payer"), payer_total)
    return (
        payments.filter(
            filled("physician_specialty", "payer") & is_positive(F.col("amount"))
        )
        .groupBy("physician_specialty", "payer")
        .agg(F.sum("amount").alias("paid"))
        .groupBy("physician_specialty")
        .agg(
            F.sum(payer_total).alias("total"),
            F.count("*").alias("payers"),
            top_payer.label.alias("top_payer"),
            (top_payer.value / F.sum(payer_total)).alias("top_share"),
            (
                F.sum(payer_total * payer_total)
                / F.sum(payer_total)
                / F.sum(payer_total)
            ).alias("concentration"),
        )
    )

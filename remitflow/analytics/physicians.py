"""Physician-level payment summaries, profiles and timelines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions.amounts import round_to_cents
from remitflow.functions.dates import parse_date
from remitflow.functions.text import filled, null_if_empty
from remitflow.operators.columns import filter_dated_payments
from remitflow.operators.ranking import argmax, max_row_per_key
from remitflow.operators.spans import merge_spans, aggregate_slice_spans


def summarize_physicians(payments: DataFrame) -> DataFrame:
    """Return each physician's payment count, total, distinct payers, first and last date, and top payer by amount."""
    per_payer = (
        payments.filter(filled("physician_id"))
        .withColumn("paid_on", parse_date(F.col("date_payment")))
        .groupBy("physician_id", null_if_empty(F.col("payer")).alias("payer"))
        .agg(
            F.count("*").alias("cnt"),
            F.sum("amount").alias("paid"),
            F.min("paid_on").alias("first_date"),
            F.max("paid_on").alias("last_date"),
        )
    )
    top_payer = argmax(round_to_cents(F.col("paid")), F.col("payer"), F.col("paid"))
    return per_payer.groupBy("physician_id").agg(
        F.sum("cnt").alias("cnt"),
        F.sum("paid").alias("total"),
        F.count("payer").alias("payers"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        top_payer.label.alias("top_payer"),
        top_payer.value.alias("top_payer_total"),
    )


def directory(records: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the latest reported name and location, plus stored payment totals, for physicians in either input."""
    profiles = records.select(
        F.col("physician_profile_id").alias("physician_id"),
        parse_date(F.col("payment_publication_date")).alias("published_on"),
        F.col("physician_last_name").alias("last_name"),
        F.col("physician_first_name").alias("first_name"),
        F.col("recipient_city").alias("city"),
        F.col("recipient_state").alias("state"),
        F.lit(True).alias("has_record"),
    )
    latest_profiles = max_row_per_key(
        profiles.filter(filled("physician_id")), ["physician_id"], profiles.columns[1:]
    )
    by_physician = payments.filter(filled("physician_id")).groupBy("physician_id")
    payment_totals = by_physician.agg(
        F.count("*").alias("cnt"), F.sum("amount").alias("revenue")
    )
    entries = latest_profiles.join(payment_totals, "physician_id", "full").fillna(
        {"has_record": False, "cnt": 0}
    )
    return entries.select(
        "physician_id",
        "first_name",
        "last_name",
        "city",
        "state",
        "has_record",
        "cnt",
        "revenue",
    )


def find_threshold_crossings(
    payments: DataFrame, threshold: float = 10_000
) -> DataFrame:
    """Find the first date in each calendar year on which a physician's year-to-date total reached ``threshold``."""
    daily_totals = (
        filter_dated_payments(
            payments.filter(filled("physician_id") & F.col("amount").isNotNull())
        )
        .groupBy("physician_id", "paid_on")
        .agg(F.count("*").alias("cnt"), F.sum("amount").alias("total"))
        .withColumn("pay_year", F.year("paid_on"))
    )
    # Each window partition has at most 366 rows, regardless of the physician's payment volume.
    ytd_window = Window.partitionBy("physician_id", "pay_year").orderBy("paid_on")
    crossing = F.struct(F.col("paid_on").alias("crossed_on"), "total_then", "cnt_then")
    return (
        daily_totals.withColumns(
            {
                "total_then": F.sum("total").over(ytd_window),
                "cnt_then": F.sum("cnt").over(ytd_window),
            }
        )
        .groupBy("physician_id", "pay_year")
        .agg(
            F.min(
                F.when(round_to_cents(F.col("total_then")) >= threshold, crossing)
            ).alias("crossing"),
            F.sum("total").alias("year_total"),
        )
        .filter(F.col("crossing").isNotNull())
        .select("physician_id", "pay_year", "crossing.*", "year_total")
    )


def sessionize_payments(payments: DataFrame, gap_days: int = 180) -> DataFrame:
    """Group payments into sessions per physician and payer. A gap longer than ``gap_days`` starts a new session."""
    key_cols = ["physician_id", "payer"]
    events = filter_dated_payments(payments.filter(filled(*key_cols)))
    sessions = merge_spans(
        aggregate_slice_spans(
            events, key_cols, F.unix_date("paid_on"), F.col("amount"), gap_days
        ),
        key_cols,
        gap_days,
    )
    return sessions.select(
        *key_cols,
        F.date_from_unix_date("first").alias("first_date"),
        F.date_from_unix_date("last").alias("last_date"),
        F.col("events").alias("cnt"),
        "total",
    )

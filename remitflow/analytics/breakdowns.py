"""Payment aggregates by specialty, amount, month, state, hospital and product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.functions.amounts import round_to_cents
from remitflow.functions.dates import format_month, month_index, parse_date
from remitflow.functions.text import filled, null_if_empty
from remitflow.operators.ranking import argmax
from remitflow.operators.records import filter_valid_amounts
from remitflow.schemas import PRODUCT_SLOTS

LEVEL_SEPARATOR = "|"


def aggregate_by_specialty_hierarchy(payments: DataFrame) -> DataFrame:
    """Roll up payment count, total and distinct physicians by specialty hierarchy. Depth 0 is the grand total."""
    specialty = F.col("specialty")
    num_levels = F.when(specialty == "", 0).otherwise(
        F.size(F.split(specialty, f"[{LEVEL_SEPARATOR}]"))
    )
    sum_exprs = [F.sum("cnt").alias("cnt"), F.sum("total").alias("total")]
    return (
        payments.groupBy(
            F.coalesce("physician_specialty", F.lit("")).alias("specialty"),
            "physician_id",
        )
        .agg(F.count("*").alias("cnt"), F.sum("amount").alias("total"))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), num_levels)))
        .withColumn(
            "specialty_path",
            F.expr(f"substring_index(specialty, '{LEVEL_SEPARATOR}', depth)"),
        )
        .groupBy("depth", "specialty_path")
        .agg(
            *sum_exprs,
            F.count_distinct(null_if_empty(F.col("physician_id"))).alias("physicians"),
        )
    )


def count_by_amount_bucket(payments: DataFrame) -> DataFrame:
    """Count payments by nature of payment and amount bucket, with boundaries at 1,000, 2,000 and 10,000."""
    amount = F.col("amount")
    buckets = {
        "no_amount": amount.isNull(),
        "up_to_1000": amount <= 1000,
        "over_1000": (amount > 1000) & (amount <= 2000),
        "over_2000": (amount > 2000) & (amount < 10_000),
        "from_10000": amount >= 10_000,
    }
    count_exprs = (
        F.count_if(condition).alias(name) for name, condition in buckets.items()
    )
    return payments.groupBy("nature_of_payment").agg(
        *count_exprs, F.sum(amount).alias("total")
    )


def aggregate_by_month_and_nature(payments: DataFrame) -> DataFrame:
    """Compute count, total and maximum amount by month and nature of payment. Invalid dates get a null month."""
    # Pre-aggregate by date string so each date is parsed once per nature of payment instead of once per row.
    return (
        payments.groupBy("date_payment", "nature_of_payment")
        .agg(
            F.count("*").alias("cnt"),
            F.sum("amount").alias("total"),
            F.max("amount").alias("max_amount"),
        )
        .withColumn("paid_on", parse_date(F.col("date_payment")))
        .groupBy(month_index(F.col("paid_on")).alias("pay_month"), "nature_of_payment")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.sum("total").alias("total"),
            F.max("max_amount").alias("max_amount"),
        )
        .withColumn("pay_month", format_month(F.col("pay_month")))
    )


def aggregate_by_state_and_year(records: DataFrame) -> DataFrame:
    """Cube record count, total and distinct physicians by state and program year. ``grain`` identifies subtotals."""
    state = null_if_empty(F.upper(F.trim("recipient_state"))).alias("state")
    physician = null_if_empty(F.col("physician_profile_id")).alias("physician")
    grain = F.get(
        F.lit(["state_year", "state", "year", "all"]), F.grouping_id().cast("int")
    )
    return (
        filter_valid_amounts(records)
        .groupBy(state, "program_year", physician)
        .agg(F.count("*").alias("records"), F.sum("amount").alias("total"))
        .cube("state", "program_year")
        .agg(
            grain.alias("grain"),
            F.sum("records").alias("records"),
            F.sum("total").alias("total"),
            F.count_distinct("physician").alias("physicians"),
        )
        .select("grain", "state", "program_year", "records", "total", "physicians")
    )


def summarize_hospitals(records: DataFrame) -> DataFrame:
    """Return each teaching hospital's most frequent name, totals, payer count and top nature of payment by amount."""
    hospital_col = "teaching_hospital_id"
    name_col = "teaching_hospital_name"
    nature_col = "nature_of_payment"
    dimensions = (name_col, "payer_id", nature_col)
    # Each row of ``subtotals`` has one dimension set. The others are null, so the final aggregates ignore them.
    subtotals = (
        filter_valid_amounts(records.filter(filled(hospital_col)))
        .groupingSets(
            [[hospital_col, dimension] for dimension in dimensions],
            hospital_col,
            *dimensions,
        )
        .agg(
            F.count("*").alias("records"),
            F.sum("amount").alias("total"),
            (F.grouping(name_col) == 0).alias("by_name"),
        )
    )
    return subtotals.groupBy(hospital_col).agg(
        argmax(F.col("records"), F.col(name_col)).label.alias("hospital_name"),
        F.sum(F.when(F.col("by_name"), F.col("records"))).alias("records"),
        F.sum(F.when(F.col("by_name"), F.col("total"))).alias("total"),
        F.count("payer_id").alias("payers"),
        argmax(round_to_cents(F.col("total")), F.col(nature_col)).label.alias(
            "top_nature"
        ),
    )


def products(records: DataFrame) -> DataFrame:
    """Sum spending by payer and product, attributing each amount both in full and split evenly across its products."""
    product_names = F.array(
        *(
            F.lower(F.trim(F.coalesce(f"product_name_{slot}", F.lit(""))))
            for slot in PRODUCT_SLOTS
        )
    )
    share = F.col("amount") / F.greatest(F.size("products"), F.lit(1))
    return (
        filter_valid_amounts(records)
        .withColumn("products", F.array_distinct(F.array_remove(product_names, "")))
        .select(
            "payer_id",
            "amount",
            share.alias("share"),
            F.explode_outer("products").alias("product"),
        )
        .groupBy("payer_id", "product")
        .agg(
            F.count("*").alias("records"),
            F.sum("amount").alias("named_total"),
            F.sum("share").alias("split_total"),
        )
    )

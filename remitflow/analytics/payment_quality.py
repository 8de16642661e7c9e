"""Data quality checks for stored payments: invalid keys, duplicates and outliers."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.functions.amounts import round_to_cents, is_positive
from remitflow.functions.dates import parse_date
from remitflow.functions.keys import (
    NULL_PART,
    SEPARATOR,
    concat_key_parts,
    extract_record_id,
)
from remitflow.functions.text import filled, matching_condition_names
from remitflow.operators.joins import join_summary, semi_join
from remitflow.operators.quantiles import exact_quantiles
from remitflow.sources.scratch import materialize

_DUPLICATE_MATCH_COLUMNS = (
    "physician_id",
    "date_payment",
    "payer",
    "nature_of_payment",
    "amount",
)


def find_key_issues(payments: DataFrame) -> DataFrame:
    """Return one row per payment and issue that would cause missing or incorrect key lookup results."""
    key = F.col("_id")
    issue_conditions = {
        "key_mismatch": ~key.startswith(
            concat_key_parts(F.col("physician_id"), F.col("date_payment"), F.lit(""))
        ),
        "no_record_id": key.endswith(SEPARATOR) | key.endswith(SEPARATOR + NULL_PART),
        "bad_date": parse_date(F.col("date_payment")).isNull(),
    }
    return payments.select(
        key,
        F.explode(matching_condition_names(issue_conditions)).alias("problem"),
        "physician_id",
        "date_payment",
    )


def find_rekeyed_records(payments: DataFrame) -> DataFrame:
    """Find payments whose record id appears under multiple keys, e.g. after a physician or date correction."""
    records = payments.select(
        "_id", extract_record_id(F.col("_id")).alias("record_id"), "amount"
    ).dropna(subset="record_id")
    conflicts = (
        records.groupBy("record_id")
        .agg(F.count("*").alias("key_count"), F.sum("amount").alias("record_total"))
        .filter(F.col("key_count") > 1)
    )
    return join_summary(records, materialize(conflicts, "conflicts"), ["record_id"])


def find_suspected_duplicates(payments: DataFrame) -> DataFrame:
    """Find payment groups with the same physician, payer, date, nature and amount, and their potential excess amount.

    Duplicates are rare, so candidates are found by counting 8-byte hashes before grouping on the full column values.
    """
    eligible_payments = payments.filter(
        filled("physician_id", "date_payment", "payer") & (F.col("amount") > 0)
    )
    hashed = eligible_payments.withColumn("hash", F.xxhash64(*_DUPLICATE_MATCH_COLUMNS))
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter(F.col("count") > 1), "hashes"
    )
    return (
        semi_join(hashed, duplicate_hashes, ["hash"])
        .groupBy(*_DUPLICATE_MATCH_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("_id").alias("first_id"),
            F.max("_id").alias("last_id"),
        )
        .filter(F.col("copies") > 1)
        .withColumn("excess_amount", F.col("amount") * (F.col("copies") - 1))
    )


def find_outliers(payments: DataFrame, iqr_multiplier: float = 3) -> DataFrame:
    """Find payments above the upper Tukey fence, ``Q3 + iqr_multiplier * IQR``, for their nature of payment."""
    amount = F.col("amount")
    upper_fence = F.col("fence")
    positive_payments = payments.filter(is_positive(amount)).select(
        "_id", "nature_of_payment", amount
    )
    quartiles = exact_quantiles(
        positive_payments,
        "nature_of_payment",
        "amount",
        {"q1": Fraction(1, 4), "q3": Fraction(3, 4)},
    )
    fences = quartiles.withColumn(
        "fence", F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    )
    with_fences = join_summary(
        positive_payments, materialize(fences, "fences"), ["nature_of_payment"]
    )
    # The unrounded comparison is implied by the rounded one, but short-circuits the rounding for most rows.
    return with_fences.filter(
        (amount > upper_fence) & (round_to_cents(amount) > round_to_cents(upper_fence))
    )

"""Features shared by several models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.analytics.breakdowns import LEVEL_SEPARATOR
from remitflow.functions.amounts import is_finite
from remitflow.functions.dates import parse_date
from remitflow.functions.text import filled, null_if_empty
from remitflow.operators.ranking import argmax

# Models are trained on the years before this one and score the remaining data.
SCORED_YEAR = 2024


def paid_before(year: int) -> Column:
    """Return whether a payment has a valid date before ``year``. Never null."""
    return F.coalesce(F.year(parse_date(F.col("date_payment"))) < year, F.lit(False))


def amount_bucket(amount: Column, buckets_per_doubling: float) -> Column:
    """Bucket the absolute amount on a log scale as a string category, or 'none' if it is null or non-finite."""
    bucket = F.floor(F.log2(F.abs(amount) + 1) * buckets_per_doubling).cast("string")
    return F.when(is_finite(amount), bucket).otherwise("none")


def specialty_field() -> Column:
    """Extract the second level of the physician specialty, or null if there is none."""
    specialty = F.col("physician_specialty")
    second_level = F.substring_index(
        F.substring_index(specialty, LEVEL_SEPARATOR, 2), LEVEL_SEPARATOR, -1
    )
    return F.when(specialty.contains(LEVEL_SEPARATOR), null_if_empty(second_level))


def most_frequent_physician_fields(payments: DataFrame) -> DataFrame:
    """Return each physician's most frequent specialty ``field``, or null if they have none."""
    return (
        payments.filter(filled("physician_id"))
        .groupBy("physician_id", specialty_field().alias("field"))
        .count()
        .groupBy("physician_id")
        .agg(argmax(F.col("count"), F.col("field")).label.alias("field"))
    )

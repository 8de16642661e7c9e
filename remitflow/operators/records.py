"""Convert wide records, already parsed by header, into keyed payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.functions.amounts import is_number, parse_amount_strict
from remitflow.functions.dates import parse_date
from remitflow.functions.keys import payment_key
from remitflow.operators.columns import computed_once
from remitflow.schemas import PAYMENT_SOURCE_COLUMNS

RAW_AMOUNT_COLUMN = PAYMENT_SOURCE_COLUMNS["amount"]


def filter_valid_amounts(records: DataFrame) -> DataFrame:
    """Return records with a numeric amount, parsed into ``amount``. Invalid amounts are never coerced to 0."""
    return computed_once(
        records, "amount", parse_amount_strict(F.col(RAW_AMOUNT_COLUMN))
    ).filter(F.col("amount").isNotNull())


def filter_invalid_amounts(records: DataFrame) -> DataFrame:
    """Return the records that ``filter_valid_amounts`` excludes."""
    return records.filter(~is_number(F.col(RAW_AMOUNT_COLUMN)))


def records_to_payments(records: DataFrame) -> DataFrame:
    """Convert records with valid amounts to payments, including ``record_id`` and the ``published_on`` date."""
    string_cols = [
        F.col(column).alias(field)
        for field, column in PAYMENT_SOURCE_COLUMNS.items()
        if field != "amount"
    ]
    published_on = parse_date(F.col("payment_publication_date")).alias("published_on")
    return (
        filter_valid_amounts(records)
        .select(*string_cols, "amount", published_on)
        .withColumn("_id", payment_key())
    )

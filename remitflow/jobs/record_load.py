"""Load records that have already been parsed into columns by header name."""

from pyspark.sql import DataFrame

from remitflow.operators.records import (
    RAW_AMOUNT_COLUMN,
    records_to_payments,
    filter_invalid_amounts,
)
from remitflow.schemas import PAYMENT_COLUMNS
from remitflow.sources.keyed_table import KeyedTable

# Records have no arrival order, so keep the latest publication date and break ties on the other columns.
_PRECEDENCE_COLUMNS = (
    "published_on",
    "amount",
    "payer",
    "physician_specialty",
    "nature_of_payment",
    "physician_id",
    "date_payment",
)


class InvalidAmountError(ValueError):
    """Raised when a record's amount is missing or non-numeric and no quarantine path was given."""


def convert_records(
    records: DataFrame, quarantine_path: str | None = None
) -> DataFrame:
    """Convert records to keyed payments without deduplicating them.

    Records with an invalid amount are written unchanged to a new folder at ``quarantine_path``. If no path
    is given, the first invalid record raises ``InvalidAmountError``.
    """
    invalid_records = filter_invalid_amounts(records)
    if quarantine_path:
        invalid_records.write.parquet(quarantine_path)
    elif example := invalid_records.select("record_id", RAW_AMOUNT_COLUMN).first():
        raise InvalidAmountError(
            f"record {example.record_id} has the amount {example[RAW_AMOUNT_COLUMN]!r}"
        )
    return records_to_payments(records).select(*PAYMENT_COLUMNS)


def merge_records(records: DataFrame, table: KeyedTable) -> None:
    """Upsert records by key, skipping invalid amounts. The merge is a single commit, so it is safe to rerun."""
    table.upsert(
        records_to_payments(records), order=_PRECEDENCE_COLUMNS, written_by="records"
    )

"""Audit jobs that write their findings to a directory for follow-up."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.analytics import record_quality, versions
from remitflow.operators.messages import defective_messages, fail_on_rejected
from remitflow.sources.scratch import save


def quarantine_messages(
    messages: DataFrame, output_dir: str, fail_fast: bool = False
) -> DataFrame:
    """Write and return rejected and malformed messages. With ``fail_fast``, raise on the first rejected message."""
    defective = defective_messages(messages)
    if fail_fast:
        fail_on_rejected(defective.filter(~F.col("accepted")))
    return save(defective, output_dir)


def record_change_feed(
    messages: DataFrame, payments: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return the changes that ingesting the messages would make, without applying them."""
    return save(versions.build_change_feed(messages, payments), output_dir)


def audit_records(records: DataFrame, output_dir: str) -> DataFrame:
    """Write invalid records with the data quality rules they violate, and return the counts per reporting payer."""
    invalid_records = save(record_quality.find_invalid_records(records), output_dir)
    return record_quality.count_violations_per_payer(records, invalid_records)

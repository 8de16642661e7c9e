"""Parse streaming CSV messages by field position.

Streams have no header and must keep running, so parsing is lenient: quotes are removed, missing text
becomes '' and invalid amounts become 0.0. Only lines that end before the record ID are rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.amounts import parse_amount_lenient
from remitflow.functions.csv_fields import (
    remove_quotes,
    has_field_count,
    has_odd_quotes,
    extract_fields_lenient,
)
from remitflow.functions.keys import payment_key
from remitflow.functions.text import ascii_lower, filled
from remitflow.operators.columns import computed_once
from remitflow.schemas import (
    HEADER_NAMES,
    MESSAGE_ID,
    PAYMENT_SOURCE_COLUMNS,
    RECORD_COLUMNS,
)

FIELD_POSITIONS = {
    field: RECORD_COLUMNS.index(column)
    for field, column in PAYMENT_SOURCE_COLUMNS.items()
}


class RejectedMessageError(ValueError):
    """Raised when a message cannot be parsed and the caller chose to fail rather than quarantine it."""


def parse_messages(messages: DataFrame, line_col: str = "msg_value") -> DataFrame:
    """Parse each message, adding the payment fields, ``_id``, the raw ``amount_text`` and an ``accepted`` flag."""
    with_fields = computed_once(
        messages,
        "_fields",
        extract_fields_lenient(F.col(line_col), list(FIELD_POSITIONS.values())),
    )
    *fields, remainder = (F.col("_fields")[i] for i in range(len(FIELD_POSITIONS) + 1))
    raw_fields = dict(zip(FIELD_POSITIONS, fields))
    parsed = with_fields.withColumns(
        {
            **{name: remove_quotes(field) for name, field in raw_fields.items()},
            # Quotes are not stripped from the amount, so a quoted number is treated as invalid.
            "amount": parse_amount_lenient(raw_fields["amount"]),
            "amount_text": raw_fields["amount"],
            "accepted": F.col("_fields").isNotNull()
            & ((raw_fields["record_id"] != "") | (remainder != "")),
        }
    )
    return parsed.withColumn("_id", payment_key()).drop("_fields")


def accepted_payments(messages: DataFrame) -> DataFrame:
    """Parse messages and return the accepted ones with their payment keys."""
    return parse_messages(messages).filter("accepted")


def defect_reason() -> Column:
    """Return a parsed message's defect reason, or null if there is none. Not all defects cause rejection."""
    line = F.col("msg_value")
    has_expected_field_count = has_field_count(line, len(RECORD_COLUMNS))
    is_header = ascii_lower(F.col("record_id")) == HEADER_NAMES["record_id"].lower()
    content_defect = F.when(~F.col("accepted"), "too_short").when(is_header, "header")
    return (
        F.when(~filled("msg_value"), "empty")
        .when(has_expected_field_count, content_defect)
        .when(has_odd_quotes(line), "odd_quotes")
        .otherwise(content_defect.otherwise("field_count"))
    )


def defective_messages(messages: DataFrame) -> DataFrame:
    """Return rejected or malformed messages with their original payload and defect ``reason``."""
    validated = computed_once(parse_messages(messages), "reason", defect_reason())
    return validated.filter(F.col("reason").isNotNull()).select(
        *MESSAGE_ID, "reason", "accepted", "msg_value"
    )


def fail_on_rejected(rejected: DataFrame) -> None:
    """Raise ``RejectedMessageError`` for the first rejected message by topic, partition and offset, if any."""
    first = rejected.select(*MESSAGE_ID, "reason").orderBy(*MESSAGE_ID).first()
    if first:
        raise RejectedMessageError(
            f"{first.topic}[{first.partition_id}] offset {first.msg_offset}: {first.reason}"
        )

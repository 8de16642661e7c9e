"""Parse schemaless JSON documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from remitflow.functions.json_text import (
    as_number,
    as_text,
    json_type,
    get_member,
    parse_object,
)
from remitflow.operators.columns import computed_once
from remitflow.schemas import PAYMENT_SCHEMA, PAYMENT_COLUMNS, PAYMENT_VALUE_COLUMNS

_READERS = {StringType(): as_text, DoubleType(): as_number}


def read_documents(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse documents into the payment schema, with a ``readable`` flag indicating whether parsing succeeded.

    Unknown fields are ignored, and a type mismatch in one field does not affect other columns.
    Columns in ``passthrough_cols`` are included unchanged.
    """
    parsed = F.col("parsed")
    values = [
        _READERS[PAYMENT_SCHEMA[name].dataType](get_member(parsed, name)).alias(name)
        for name in PAYMENT_VALUE_COLUMNS
    ]
    parsed_documents = computed_once(
        documents, "parsed", parse_object(F.col("doc_json"))
    )
    return parsed_documents.select(
        "_id", *values, parsed.isNotNull().alias("readable"), *passthrough_cols
    )


def count_field_types(documents: DataFrame) -> DataFrame:
    """Count documents by top-level field and JSON type to detect schema drift."""
    return (
        documents.select("_id", F.explode(parse_object(F.col("doc_json"))))
        .groupBy(
            as_text(F.col("key")).alias("field_name"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(F.count("*").alias("docs"), F.min("_id").alias("first_id"))
        .withColumn("declared", F.col("field_name").isin(*PAYMENT_COLUMNS))
    )


def compare_with_stored(documents: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare documents with stored payments by ``_id``, marking each as absent, unreadable, same or different."""
    # The keys alone are often small enough to broadcast, which avoids shuffling the stored table.
    matched_payments = payments.join(documents.select("_id"), "_id", "left_semi")
    stored = matched_payments.select(
        "_id", F.struct(*PAYMENT_VALUE_COLUMNS).alias("stored")
    )
    # Skip parsing documents that have no stored row to compare against.
    json_to_parse = F.when(F.col("stored").isNotNull(), F.col("doc_json"))
    compared = read_documents(
        documents.join(stored, "_id", "left").withColumn("doc_json", json_to_parse),
        "stored",
    )
    status = (
        F.when(F.col("stored").isNull(), "absent")
        .when(~F.col("readable"), "unreadable")
        .when(F.struct(*PAYMENT_VALUE_COLUMNS) == F.col("stored"), "same")
        .otherwise("different")
    )
    return compared.select(
        "_id",
        status.alias("status"),
        F.col("stored.payer").alias("stored_payer"),
        F.col("stored.amount").alias("stored_amount"),
    )

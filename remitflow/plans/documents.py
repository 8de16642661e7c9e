"""JSON document ingestion and payment exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.operators import documents
from remitflow.plans import sql_parts as sql
from remitflow.schemas import PAYMENT_COLUMNS, PAYMENT_VALUE_COLUMNS
from remitflow.sources import datasets
from remitflow.sources.exports import (
    MonthlyPartitions,
    read_json_documents,
    write_json_documents,
)
from remitflow.sources.scratch import output_folder, scratch_folder

_OBJECTS = """(
    SELECT _id, CASE WHEN json_valid(doc_json) THEN if(json_type(doc_json) = 'OBJECT', doc_json, NULL) END AS body
    FROM payment_documents)"""
_MEMBERS = f"""(
    SELECT _id, m.key AS field_name, m.value AS member,
        if(m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), 'number', replace(lower(m.type), 'varchar', 'string'))
            AS json_type
    FROM {_OBJECTS}, json_each(body) m
    QUALIFY row_number() OVER (PARTITION BY _id, m.key ORDER BY m.id DESC) = 1)"""


def load_documents_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse schemaless documents using the declared payment schema.

    Unknown fields are ignored. The amount must be a JSON number; string columns accept any value.
    """
    return documents.read_documents(datasets.documents(spark, data_dir))


LOAD_DOCUMENTS_WITH_SCHEMA_SQL = f"""
    SELECT _id,
        max(member ->> '$') FILTER (field_name = 'physician_id') AS physician_id,
        max(member ->> '$') FILTER (field_name = 'date_payment') AS date_payment,
        max(member ->> '$') FILTER (field_name = 'payer') AS payer,
        (max(member ->> '$') FILTER (field_name = 'amount' AND json_type = 'number'))::DOUBLE AS amount,
        max(member ->> '$') FILTER (field_name = 'physician_specialty') AS physician_specialty,
        max(member ->> '$') FILTER (field_name = 'nature_of_payment') AS nature_of_payment,
        body IS NOT NULL AS readable
    FROM {_OBJECTS} LEFT JOIN {_MEMBERS} USING (_id) GROUP BY ALL"""


def document_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by field and JSON type, and flag whether the schema declares each field."""
    return documents.count_field_types(datasets.documents(spark, data_dir))


DOCUMENT_FIELD_CENSUS_SQL = f"""
    SELECT field_name, json_type, count(*) AS docs, min(_id) AS first_id, field_name IN {PAYMENT_COLUMNS} AS declared
    FROM {_MEMBERS} GROUP BY ALL"""


def lookup_documents_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each document by key and report whether the stored row is absent, identical or different."""
    return documents.compare_with_stored(
        datasets.documents(spark, data_dir), datasets.payments(spark, data_dir)
    )


LOOKUP_DOCUMENTS_BY_KEY_SQL = f"""
    SELECT d._id,
        CASE WHEN p._id IS NULL THEN 'absent'
            WHEN NOT readable THEN 'unreadable'
            WHEN {" AND ".join(f"d.{name} IS NOT DISTINCT FROM p.{name}" for name in PAYMENT_VALUE_COLUMNS)} THEN 'same'
            ELSE 'different' END AS status,
        p.payer AS stored_payer, p.amount AS stored_amount
    FROM ({LOAD_DOCUMENTS_WITH_SCHEMA_SQL}) d LEFT JOIN payments p ON p._id = d._id"""


def export_documents_json(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export payments as JSON Lines to the new directory ``out``, then read them back."""
    output_dir = output_folder(spark, out, "documents")
    write_json_documents(datasets.payments(spark, data_dir), output_dir)
    return read_json_documents(spark, output_dir)


EXPORT_DOCUMENTS_JSON_SQL = "SELECT * FROM payments"


def monthly_folder_export(
    spark: SparkSession, data_dir: str, again: str = "2024-02", out: str | None = None
) -> DataFrame:
    """Export payments partitioned by month, overwrite the month given by ``again``, and summarize each partition."""
    payments = datasets.payments(spark, data_dir)
    partitions = MonthlyPartitions(spark, out or scratch_folder(spark, "months"))
    partitions.write(payments)
    partitions.replace_month(payments, again)
    return (
        partitions.read()
        .groupBy("pay_month")
        .agg(
            F.count("*").alias("cnt"),
            F.sum("amount").alias("total"),
            F.min("_id").alias("first_id"),
            F.max("_id").alias("last_id"),
        )
    )


MONTHLY_FOLDER_EXPORT_SQL = f"""
    SELECT ifnull(strftime(paid_on, '%Y-%m'), 'undated') AS pay_month, count(*) AS cnt, sum(amount) AS total,
        min(_id) AS first_id, max(_id) AS last_id
    FROM {sql.DATED_PAYMENTS} GROUP BY ALL"""

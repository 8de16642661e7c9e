"""Readers for the five tables in a data directory, each with an explicit schema.

A data directory is either an archive, which stores each table as ``NAME.parquet``, or a data lake
that the jobs write to. This lets every analysis run on either an extract or live data.
"""

from pyspark.sql import DataFrame, SparkSession

from remitflow import schemas
from remitflow.sources.csv_files import FileCatalog, read_lines
from remitflow.sources.few_files import repartition_if_few_files
from remitflow.sources.filesystem import FileSystem
from remitflow.sources.index import Query
from remitflow.sources.keyed_table import KeyedTable
from remitflow.sources.payment_table import (
    query_payments,
    read_payments,
    scratch_payment_table,
)
from remitflow.sources.scratch import scratch_folder
from remitflow.sources.topics import FolderTopics

LAKE_FOLDERS = {
    "payments": "payments",
    "payment_messages": "topics",
    "payment_lines": "deliveries",
    "payment_records": "records",
    "payment_documents": "documents",
}


def location(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Resolve a table's path under ``data_dir``; it may be a single file or a directory."""
    candidates = [
        f"{data_dir.rstrip('/')}/{name}"
        for name in (f"{table_name}.parquet", LAKE_FOLDERS[table_name])
    ]
    path = next(filter(FileSystem(spark, data_dir).exists, candidates), None)
    if path is None:
        raise FileNotFoundError(f"found neither {' nor '.join(candidates)}")
    return path


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current snapshot of the keyed payments table."""
    return read_payments(spark, location(spark, data_dir, "payments"))


def run_payments_query(spark: SparkSession, data_dir: str, query: Query) -> DataFrame:
    """Run a query on the payments table, using a suitable secondary index if one exists."""
    return query_payments(spark, location(spark, data_dir, "payments"), query)


def copy_payments_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Create a writable scratch copy of the payments table."""
    return scratch_payment_table(spark, location(spark, data_dir, "payments"))


def topics(spark: SparkSession, data_dir: str) -> FolderTopics:
    """Return the file-backed topics that streams can subscribe to."""
    return FolderTopics(spark, location(spark, data_dir, "payment_messages"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages published to all topics so far. Each message holds one CSV line."""
    return topics(spark, data_dir).read()


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source CSV files as one row per line."""
    path = location(spark, data_dir, "payment_lines")
    if not path.endswith(".parquet"):
        return read_lines(
            FileCatalog(spark, scratch_folder(spark, "files")).register(path)
        )
    return repartition_if_few_files(
        spark.read.schema(schemas.LINE_SCHEMA).parquet(path), path, *schemas.LINE_ID
    )


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide records, already parsed by header into 75 string columns."""
    return spark.read.schema(schemas.RECORD_SCHEMA).parquet(
        location(spark, data_dir, "payment_records")
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON documents sourced from a schemaless store."""
    path = location(spark, data_dir, "payment_documents")
    return repartition_if_few_files(
        spark.read.schema(schemas.DOCUMENT_SCHEMA).parquet(path), path, "_id"
    )

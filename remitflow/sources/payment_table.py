"""Helpers for creating, reading and running SQL against the keyed payments table."""

from pyspark.sql import DataFrame, SparkSession

from remitflow.schemas import PAYMENT_SCHEMA
from remitflow.sources.index import Query, SecondaryIndex, answer
from remitflow.sources.keyed_table import KeyedTable
from remitflow.sources.scratch import scratch_folder

VIEW_NAME = "payments"


def create_payment_table(
    spark: SparkSession, location: str, initial: str | None = None
) -> KeyedTable:
    """Create a payments table keyed by ``_id``, optionally seeded from the table or Parquet files at ``initial``."""
    return KeyedTable.create(
        spark, location, PAYMENT_SCHEMA, key=["_id"], initial=initial
    )


def scratch_payment_table(
    spark: SparkSession, initial: str | None = None
) -> KeyedTable:
    """Create a temporary payments table for the application's lifetime. Writes do not modify ``initial``."""
    return create_payment_table(spark, scratch_folder(spark, "payments"), initial)


def index_by_payer(table: KeyedTable, location: str) -> SecondaryIndex:
    """Create a covering index for lookups by payer."""
    return SecondaryIndex.create(
        table, location, "payer", include=["amount", "nature_of_payment"]
    )


def read_payments(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``PAYMENT_SCHEMA`` columns from a keyed table or plain Parquet files."""
    if KeyedTable.exists(spark, location):
        return KeyedTable(spark, location).read().select(*PAYMENT_SCHEMA.names)
    return spark.read.schema(PAYMENT_SCHEMA).parquet(location)


def query_payments(spark: SparkSession, location: str, query: Query) -> DataFrame:
    """Run a query on the payments at ``location``. Keyed tables use a suitable index if one exists."""
    if KeyedTable.exists(spark, location):
        return answer(
            KeyedTable(spark, location),
            lambda df: query(df.select(*PAYMENT_SCHEMA.names)),
        )
    return query(spark.read.schema(PAYMENT_SCHEMA).parquet(location))


def register_payments_view(payments: DataFrame) -> None:
    """Register the DataFrame as the session-scoped temporary view ``payments``."""
    payments.createOrReplaceTempView(VIEW_NAME)


def run_sql(payments: DataFrame, sql: str, **parameters) -> DataFrame:
    """Run a SQL query, binding ``{payments}`` to the DataFrame and each ``:name`` to a named parameter."""
    return payments.sparkSession.sql(sql, args=parameters, payments=payments)


def run_sql_at_location(
    spark: SparkSession, location: str, sql: str, **parameters
) -> DataFrame:
    """Call ``run_sql`` on the payments at ``location``, without having to register a table first."""
    return query_payments(
        spark, location, lambda payments: run_sql(payments, sql, **parameters)
    )

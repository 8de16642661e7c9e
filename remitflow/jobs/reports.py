"""Standard reports. Each returns its metrics as (section, rank, label, cnt, total) and writes row-level listings."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.analytics import lookups
from remitflow.analytics.sections import ReportSection, compute_section_metrics
from remitflow.jobs.file_load import load_files
from remitflow.jobs.together import run_concurrently
from remitflow.sources.keyed_table import KeyedTable
from remitflow.sources.payment_table import register_payments_view, read_payments
from remitflow.sources.scratch import materialize

_NATURE = "nature_of_payment"
_SPECIALTY = "physician_specialty"
_NOT_REPORTED = ("date_payment", "payer", _SPECIALTY)


def run_query_report(spark: SparkSession, location: str, folder: str) -> DataFrame:
    """Run the standard queries on a single table snapshot and register it as the SQL view ``payments``."""
    payments = read_payments(spark, location)
    register_payments_view(payments)
    listings = {
        "all_payments": lookups.select_amounts(payments),
        "payments_over_2000": lookups.filter_above_amount(payments, 2000),
        "physician_key_prefix": lookups.with_key_prefix(payments),
        "february_key_wildcard": lookups.with_key_pattern(payments),
    }
    most_frequent = partial(ReportSection, by=_NATURE, ranked_by="cnt", hide="total")
    top_five_rounded = partial(ReportSection, ranked_by="total", rounded=True, top=5)
    metrics = compute_section_metrics(
        payments,
        most_frequent("top_five_nature_by_count", top=5),
        most_frequent("nature_count_over_1000", where=F.col("amount") > 1000),
        top_five_rounded("top_five_nature_by_rounded_total", by=_NATURE, hide="cnt"),
        top_five_rounded(
            "top_five_specialty_by_rounded_total",
            by=_SPECIALTY,
            where=F.col(_SPECIALTY).isNotNull(),
        ),
        ReportSection("all_payments"),
        ReportSection("payments_over_2000", where=F.col("amount") > 2000),
        ReportSection(
            "physician_key_prefix",
            where=F.col("_id").startswith(lookups.DEFAULT_KEY_PREFIX),
        ),
        ReportSection(
            "february_key_wildcard", where=lookups.key_like(lookups.FEBRUARY_PATTERN)
        ),
    )
    return _deliver(metrics, listings, folder)


def run_load_report(
    lines: DataFrame,
    table: KeyedTable,
    folder: str,
    physician_id: str = lookups.DEFAULT_PHYSICIAN_ID,
) -> DataFrame:
    """Run the strict load, then report on both the loaded records and the resulting table."""
    records = load_files(lines, table).records
    # Resolve the table only once. Columns the metrics don't use are set to null except for the requested physician.
    masked_columns = {
        name: F.when(F.col("physician_id") == physician_id, F.col(name))
        for name in _NOT_REPORTED
    }
    payments = materialize(table.read().withColumns(masked_columns), "stored")
    listings = {
        "loaded_over_1000": lookups.filter_above_amount(records, 1000),
        "stored_physician": lookups.filter_by_physician(payments, physician_id),
        "stored_keys": lookups.keys(payments),
    }
    load_metrics = compute_section_metrics(
        records,
        ReportSection("loaded_specialty", by=_SPECIALTY, ranked_by="total"),
        ReportSection("loaded_nature", by=_NATURE, ranked_by="cnt"),
        ReportSection("loaded_all"),
        ReportSection("loaded_over_1000", where=F.col("amount") > 1000),
    )
    table_metrics = compute_section_metrics(
        payments,
        ReportSection("stored_nature", by=_NATURE, ranked_by="cnt"),
        ReportSection("stored_all"),
        ReportSection("stored_physician", where=F.col("physician_id") == physician_id),
    )
    return _deliver(load_metrics.unionByName(table_metrics), listings, folder)


def _deliver(
    metrics: DataFrame, listings: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Materialize the metrics while concurrently writing each full listing to a new subfolder named after it."""
    writers = (
        partial(df.write.parquet, f"{folder}/{name}") for name, df in listings.items()
    )
    return run_concurrently(
        metrics.sparkSession, partial(materialize, metrics, "report"), *writers
    )[0]

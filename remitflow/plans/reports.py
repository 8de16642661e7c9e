"""Standard reports on the payments table. Listings and JSON Lines are written to ``out`` or a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from remitflow.jobs import json_reports, reports
from remitflow.plans import lookups, rankings
from remitflow.sources import datasets
from remitflow.sources.scratch import scratch_folder


def payment_query_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return four rankings and the row counts and totals of four listings, all from the same table snapshot."""
    output_dir = out or scratch_folder(spark, "report")
    return reports.run_query_report(
        spark, datasets.location(spark, data_dir, "payments"), output_dir
    )


PAYMENT_QUERY_REPORT_SQL = f"""
    SELECT 'top_five_nature_by_count' AS section, rank, nature_of_payment AS label, cnt, NULL::DOUBLE AS total
    FROM ({rankings.TOP_FIVE_NATURE_BY_COUNT_SQL})
    UNION ALL SELECT 'nature_count_over_1000', *, NULL FROM ({rankings.NATURE_COUNT_OVER_1000_SQL})
    UNION ALL SELECT 'top_five_nature_by_rounded_total', rank, nature_of_payment, NULL, total
    FROM ({rankings.TOP_FIVE_NATURE_BY_ROUNDED_TOTAL_SQL})
    UNION ALL SELECT 'top_five_specialty_by_rounded_total', * FROM ({rankings.TOP_FIVE_SPECIALTY_BY_ROUNDED_TOTAL_SQL})
    UNION ALL SELECT 'all_payments', 1, NULL, count(*), sum(amount) FROM payments
    UNION ALL SELECT 'payments_over_2000', 1, NULL, count(*), sum(amount) FROM ({lookups.PAYMENTS_OVER_2000_SQL})
    UNION ALL SELECT 'physician_key_prefix', 1, NULL, count(*), sum(amount) FROM ({lookups.PHYSICIAN_KEY_PREFIX_SQL})
    UNION ALL SELECT 'february_key_wildcard', 1, NULL, count(*), sum(amount) FROM ({lookups.FEBRUARY_KEY_WILDCARD_SQL})
"""


def top_ten_specialty_json(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the top ten specialties by total amount, with each row also serialized as a JSON line."""
    output_dir = f"{out or scratch_folder(spark, 'report')}/specialties"
    return json_reports.top_specialties(
        spark, datasets.location(spark, data_dir, "payments"), output_dir
    )


def document_search_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return payments of at least 10,000 and February payments as JSON documents, with match counts."""
    output_dir = out or scratch_folder(spark, "report")
    return json_reports.run_search_report(
        spark, datasets.location(spark, data_dir, "payments"), output_dir
    )

"""Plans that convert wide records to payments and upsert them into the payments table."""

from pyspark.sql import DataFrame, SparkSession

from remitflow.analytics import versions
from remitflow.jobs.record_load import convert_records, merge_records
from remitflow.plans import sql_parts as sql
from remitflow.sources import datasets
from remitflow.sources.scratch import output_folder


def project_and_key_records(
    spark: SparkSession, data_dir: str, out: str | None = None, fail_fast: bool = False
) -> DataFrame:
    """Convert records to keyed payments. Quarantine invalid amounts in ``out``, or raise if ``fail_fast`` is set."""
    quarantine_dir = None if fail_fast else output_folder(spark, out, "quarantine")
    return convert_records(datasets.records(spark, data_dir), quarantine_dir)


PROJECT_AND_KEY_RECORDS_SQL = (
    f"SELECT {sql.PAYMENT_COLUMNS} FROM {sql.VALID_AMOUNT_RECORDS}"
)


def upsert_payment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest published record per key into a copy of the payments table and return the result."""
    table = datasets.copy_payments_table(spark, data_dir)
    merge_records(datasets.records(spark, data_dir), table)
    return table.read()


UPSERT_PAYMENT_RECORDS_SQL = sql.upsert(sql.LATEST_RECORDS)


def latest_record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published version and the version count for each record ID."""
    return versions.get_latest_records(datasets.records(spark, data_dir))


LATEST_RECORD_VERSIONS_SQL = f"""
    SELECT record_id, _id, payer, amount, nature_of_payment, published_on,
        count(*) OVER (PARTITION BY record_id) AS versions
    FROM {sql.VALID_AMOUNT_RECORDS} WHERE record_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY published_on DESC, amount DESC, _id DESC, payer DESC, nature_of_payment DESC
    ) = 1"""


def publication_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per payer and year as of each publication date, with counts of added and restated records."""
    return versions.summarize_restatements(datasets.records(spark, data_dir))


PUBLICATION_RESTATEMENTS_SQL = f"""
    WITH taken AS (SELECT * FROM {sql.VALID_AMOUNT_RECORDS} WHERE record_id <> '' AND published_on IS NOT NULL),
    standing AS (
        SELECT publication, record_id, payer_id, program_year, amount, (amount, payer_id, program_year) AS reported
        FROM taken JOIN (SELECT DISTINCT published_on AS publication FROM taken) ON published_on <= publication
        QUALIFY row_number() OVER (
            PARTITION BY publication, record_id
            ORDER BY published_on DESC, amount DESC, payer_id DESC, program_year DESC
        ) = 1
    )
    SELECT publication AS published_on, payer_id, program_year, count(*) AS records, sum(amount) AS total,
        count(*) FILTER (turn = 1) AS added,
        count(*) FILTER (turn > 1 AND earlier IS DISTINCT FROM reported) AS restated
    FROM (
        SELECT *, row_number() OVER so_far AS turn, lag(reported) OVER so_far AS earlier
        FROM standing WINDOW so_far AS (PARTITION BY record_id ORDER BY publication)
    ) GROUP BY ALL"""

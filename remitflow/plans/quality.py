"""Data quality checks for the payments table and wide records."""

from pyspark.sql import DataFrame, SparkSession

from remitflow.analytics import payment_quality, record_quality
from remitflow.jobs.audits import audit_records
from remitflow.plans import sql_parts as sql
from remitflow.schemas import RECORD_COLUMNS
from remitflow.sources import datasets
from remitflow.sources.scratch import output_folder


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose key does not match their fields, lacks a record ID or has no valid date."""
    return payment_quality.find_key_issues(datasets.payments(spark, data_dir))


KEY_INTEGRITY_AUDIT_SQL = f"""
    SELECT _id, 'key_mismatch' AS problem, physician_id, date_payment FROM payments
    WHERE NOT starts_with(_id, ifnull(physician_id, 'null') || '_' || ifnull(date_payment, 'null') || '_')
    UNION ALL SELECT _id, 'no_record_id', physician_id, date_payment FROM payments
    WHERE regexp_matches(_id, '_(null)?$')
    UNION ALL SELECT _id, 'bad_date', physician_id, date_payment FROM {sql.DATED_PAYMENTS} WHERE paid_on IS NULL"""


def rekeyed_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose record ID is stored under more than one key."""
    return payment_quality.find_rekeyed_records(datasets.payments(spark, data_dir))


REKEYED_RECORD_CONFLICTS_SQL = """
    SELECT _id, record_id, amount, count(*) OVER same_record AS key_count, sum(amount) OVER same_record AS record_total
    FROM (SELECT *, regexp_extract(_id, '_([^_]*)$', 1) AS record_id FROM payments)
    WHERE record_id NOT IN ('', 'null')
    WINDOW same_record AS (PARTITION BY record_id)
    QUALIFY key_count > 1"""


def duplicate_payment_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of suspected duplicate payments with the same physician, payer, date, nature and amount."""
    return payment_quality.find_suspected_duplicates(datasets.payments(spark, data_dir))


DUPLICATE_PAYMENT_SUSPECTS_SQL = f"""
    SELECT physician_id, date_payment, payer, nature_of_payment, amount, count(*) AS copies,
        min(_id) AS first_id, max(_id) AS last_id, amount * (count(*) - 1) AS excess_amount
    FROM payments WHERE {sql.HAS_BOTH_PARTIES} AND date_payment <> '' AND amount > 0
    GROUP BY physician_id, date_payment, payer, nature_of_payment, amount HAVING count(*) > 1"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose amount exceeds Q3 + 3 * IQR for their nature of payment."""
    return payment_quality.find_outliers(datasets.payments(spark, data_dir))


AMOUNT_OUTLIERS_SQL = f"""
    WITH priced AS (SELECT * FROM payments WHERE {sql.IS_POSITIVE}), fences AS (
        SELECT nature, sorted[(len(sorted) + 3) // 4] AS q1, sorted[(3 * len(sorted) + 3) // 4] AS q3,
            q3 + 3 * (q3 - q1) AS fence
        FROM (SELECT nature_of_payment AS nature, list(amount ORDER BY amount) AS sorted FROM priced GROUP BY ALL)
    )
    SELECT _id, nature_of_payment, amount, q1, q3, fence
    FROM priced JOIN fences ON nature_of_payment IS NOT DISTINCT FROM nature
    WHERE round(amount, 2) > round(fence, 2)"""


def record_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the 75 record columns: missing and distinct counts, max length and most frequent value."""
    return record_quality.profile_columns(datasets.records(spark, data_dir))


RECORD_COLUMN_PROFILE_SQL = f"""
    WITH counted AS (
        SELECT column_name, cell, count(*) AS n
        FROM (UNPIVOT payment_records ON COLUMNS(*) INTO NAME column_name VALUE cell)
        WHERE cell <> '' GROUP BY ALL
    )
    SELECT column_name, (SELECT count(*) FROM payment_records) - ifnull(sum(n), 0)::BIGINT AS missing,
        ifnull(sum(n), 0)::BIGINT AS filled, count(cell) AS distinct_values, max(length(cell))::INTEGER AS max_length,
        first(cell ORDER BY n DESC, cell) AS top_value, ifnull(max(n), 0) AS top_count
    FROM (SELECT unnest({list(RECORD_COLUMNS)}) AS column_name) LEFT JOIN counted USING (column_name)
    GROUP BY column_name"""


def record_rule_violations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count violations of each validation rule per reporting payer and write the invalid records to ``out``."""
    return audit_records(
        datasets.records(spark, data_dir), output_folder(spark, out, "offending")
    )


RECORD_RULE_VIOLATIONS_SQL = f"""
    SELECT payer_id, count(*) AS records, count(*) FILTER (a) AS no_record_id, count(*) FILTER (b) AS no_recipient,
        count(*) FILTER (c) AS bad_amount, count(*) FILTER (d) AS bad_date, count(*) FILTER (e) AS wrong_year,
        count(*) FILTER (a OR b OR c OR d OR e) AS bad_records
    FROM (
        SELECT payer_id, ifnull(record_id, '') = '' AS a,
            concat(physician_profile_id, teaching_hospital_id) = '' AS b,
            ({sql.number("total_amount_usdollars")}) IS NULL AS c,
            ({sql.parse_date("date_of_payment")}) IS NULL AS d,
            NOT d AND program_year IS DISTINCT FROM date_of_payment[7:] AS e
        FROM payment_records
    ) GROUP BY payer_id"""

"""Profiles of physicians and payers."""

from pyspark.sql import DataFrame, SparkSession

from remitflow.analytics import payers, physicians
from remitflow.plans import sql_parts as sql
from remitflow.sources import datasets
from remitflow.sources.scratch import output_folder, save


def physician_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each physician's payment totals, date range, distinct payer count and top payer."""
    return physicians.summarize_physicians(datasets.payments(spark, data_dir))


PHYSICIAN_SUMMARY_SQL = f"""
    SELECT physician_id, count(*) AS cnt, sum(amount) AS total, count(DISTINCT nullif(payer, '')) AS payers,
        min(paid_on) AS first_date, max(paid_on) AS last_date,
        first(payer ORDER BY round(paid, 2) DESC, payer) FILTER (payer <> '' AND paid IS NOT NULL) AS top_payer,
        first(paid ORDER BY round(paid, 2) DESC, payer) FILTER (payer <> '' AND paid IS NOT NULL) AS top_payer_total
    FROM (SELECT *, sum(amount) OVER (PARTITION BY physician_id, payer) AS paid FROM {sql.DATED_PAYMENTS})
    WHERE physician_id <> '' GROUP BY ALL"""


def physician_directory(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join each physician's latest name and location to their total revenue and write the table to ``out``."""
    directory_df = physicians.directory(
        datasets.records(spark, data_dir), datasets.payments(spark, data_dir)
    )
    return save(directory_df, output_folder(spark, out, "directory"))


PHYSICIAN_DIRECTORY_SQL = f"""
    WITH named AS (
        SELECT physician_profile_id AS physician_id, physician_first_name AS first_name,
            physician_last_name AS last_name, recipient_city AS city, recipient_state AS state, true AS found
        FROM payment_records
        QUALIFY row_number() OVER (
            PARTITION BY physician_id
            ORDER BY {sql.parse_date("payment_publication_date")} DESC, last_name DESC, first_name DESC, city DESC, state DESC
        ) = 1
    ), paid AS (SELECT physician_id, count(*) AS n, sum(amount) AS revenue FROM payments GROUP BY ALL)
    SELECT physician_id, first_name, last_name, city, state, ifnull(found, false) AS has_record, ifnull(n, 0) AS cnt,
        revenue
    FROM named FULL JOIN paid USING (physician_id) WHERE physician_id <> ''"""


def yearly_threshold_crossings(
    spark: SparkSession, data_dir: str, threshold: float = 10_000
) -> DataFrame:
    """Find the first date in each year on which a physician's year-to-date total reached ``threshold``."""
    return physicians.find_threshold_crossings(
        datasets.payments(spark, data_dir), threshold
    )


YEARLY_THRESHOLD_CROSSINGS_SQL = f"""
    SELECT DISTINCT ON (physician_id, pay_year) *
    FROM (
        SELECT physician_id, year(paid_on)::INTEGER AS pay_year, paid_on AS crossed_on,
            sum(amount) OVER so_far AS total_then, count(*) OVER so_far AS cnt_then,
            sum(amount) OVER (PARTITION BY physician_id, year(paid_on)) AS year_total
        FROM {sql.DATED_PAYMENTS} WHERE physician_id <> '' AND amount IS NOT NULL AND paid_on IS NOT NULL
        WINDOW so_far AS (PARTITION BY physician_id, year(paid_on) ORDER BY paid_on)
    ) WHERE round(total_then, 2) >= 10000 ORDER BY crossed_on"""


def relationship_spells(
    spark: SparkSession, data_dir: str, gap_days: int = 180
) -> DataFrame:
    """Sessionize payments per physician-payer pair, splitting on gaps longer than ``gap_days``."""
    return physicians.sessionize_payments(datasets.payments(spark, data_dir), gap_days)


RELATIONSHIP_SPELLS_SQL = f"""
    WITH paused AS (
        SELECT *, paid_on - lag(paid_on) OVER (PARTITION BY physician_id, payer ORDER BY paid_on) AS pause
        FROM {sql.DATED_PAYMENTS} WHERE {sql.HAS_BOTH_PARTIES} AND paid_on IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > 180) OVER (PARTITION BY physician_id, payer ORDER BY paid_on) AS n
        FROM paused
    )
    SELECT physician_id, payer, min(paid_on) AS first_date, max(paid_on) AS last_date, count(*) AS cnt,
        sum(amount) AS total
    FROM numbered GROUP BY physician_id, payer, n"""


def payer_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend per payer with prior-month, prior-year and trailing 12-month totals."""
    return payers.compute_monthly_trend(datasets.payments(spark, data_dir))


PAYER_MONTHLY_TREND_SQL = f"""
    WITH months AS (
        SELECT payer, date_trunc('month', paid_on) AS start, count(*) AS cnt, sum(amount) AS total
        FROM {sql.DATED_PAYMENTS} WHERE payer <> '' AND amount IS NOT NULL AND paid_on IS NOT NULL GROUP BY ALL
    )
    SELECT payer, strftime(a.start, '%Y-%m') AS pay_month, a.cnt, a.total,
        sum(b.total) FILTER (date_diff('month', b.start, a.start) = 1) AS prior_month_total,
        sum(b.total) FILTER (date_diff('month', b.start, a.start) = 12) AS prior_year_total,
        sum(b.total) FILTER (date_diff('month', b.start, a.start) BETWEEN 0 AND 11) AS trailing_total
    FROM months a JOIN months b USING (payer) GROUP BY ALL"""


def payer_physician_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the physicians each payer retained, gained and lost year over year."""
    return payers.compute_retention(datasets.payments(spark, data_dir))


PAYER_PHYSICIAN_RETENTION_SQL = f"""
    WITH years AS (
        SELECT payer, year(paid_on)::INTEGER AS pay_year, list(DISTINCT physician_id) AS paid
        FROM {sql.DATED_PAYMENTS} WHERE {sql.HAS_BOTH_PARTIES} AND paid_on IS NOT NULL GROUP BY ALL
    )
    SELECT a.payer, a.pay_year, len(a.paid) AS physicians, len(list_intersect(a.paid, ifnull(b.paid, []))) AS kept,
        physicians - kept AS gained, ifnull(len(b.paid), 0) - kept AS lost
    FROM years a LEFT JOIN years b ON b.payer = a.payer AND b.pay_year = a.pay_year - 1"""


def specialty_payer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payer concentration (Herfindahl-Hirschman index) for each specialty."""
    return payers.concentration(datasets.payments(spark, data_dir))


SPECIALTY_PAYER_CONCENTRATION_SQL = f"""
    SELECT physician_specialty, sum(paid) AS total, count(*) AS payers,
        first(payer ORDER BY round(paid, 2) DESC, payer) AS top_payer,
        first(part ORDER BY round(paid, 2) DESC, payer) AS top_share, sum(part * part) AS concentration
    FROM (
        SELECT physician_specialty, payer, sum(amount) AS paid,
            sum(amount) / sum(sum(amount)) OVER (PARTITION BY physician_specialty) AS part
        FROM payments WHERE physician_specialty <> '' AND payer <> '' AND {sql.IS_POSITIVE}
        GROUP BY physician_specialty, payer
    ) GROUP BY ALL"""

"""Totals by specialty, amount, month, state, hospital and product."""

from pyspark.sql import DataFrame, SparkSession

from remitflow.analytics import breakdowns
from remitflow.plans import sql_parts as sql
from remitflow.sources import datasets


def specialty_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment counts, total amounts and distinct physician counts at each level of the specialty hierarchy."""
    return breakdowns.aggregate_by_specialty_hierarchy(
        datasets.payments(spark, data_dir)
    )


SPECIALTY_HIERARCHY_TOTALS_SQL = """
    SELECT depth::INTEGER AS depth, ifnull(array_to_string(levels[:depth], '|'), '') AS specialty_path, count(*) AS cnt,
        sum(amount) AS total, count(DISTINCT nullif(physician_id, '')) AS physicians
    FROM (
        SELECT *, unnest(range(len(levels) + 1)) AS depth
        FROM (SELECT *, ifnull(string_split(nullif(physician_specialty, ''), '|'), []) AS levels FROM payments)
    ) GROUP BY ALL"""


def nature_amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by amount bucket for each nature of payment."""
    return breakdowns.count_by_amount_bucket(datasets.payments(spark, data_dir))


NATURE_AMOUNT_BANDS_SQL = """
    SELECT nature_of_payment, count(*) FILTER (band IS NULL) AS no_amount, count(*) FILTER (band = 0) AS up_to_1000,
        count(*) FILTER (band = 1) AS over_1000, count(*) FILTER (band = 2) AS over_2000,
        count(*) FILTER (band = 3) AS from_10000, sum(amount) AS total
    FROM (SELECT *, (amount > 1000)::INT + (amount > 2000)::INT + (amount >= 10000)::INT AS band FROM payments)
    GROUP BY ALL"""


def monthly_nature_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and totals by calendar month and nature of payment."""
    return breakdowns.aggregate_by_month_and_nature(datasets.payments(spark, data_dir))


MONTHLY_NATURE_TOTALS_SQL = f"""
    SELECT strftime(paid_on, '%Y-%m') AS pay_month, nature_of_payment, count(*) AS cnt, sum(amount) AS total,
        max(amount) AS max_amount
    FROM {sql.DATED_PAYMENTS} GROUP BY ALL"""


def state_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts, totals and physician counts by recipient state and program year, with all subtotals."""
    return breakdowns.aggregate_by_state_and_year(datasets.records(spark, data_dir))


STATE_YEAR_TOTALS_SQL = f"""
    SELECT grain, if(grain LIKE 'state%', nullif(upper(trim(recipient_state, ' ')), ''), NULL) AS state,
        if(grain LIKE '%year', program_year, NULL) AS program_year, count(*) AS records, sum(amount) AS total,
        count(DISTINCT nullif(physician_profile_id, '')) AS physicians
    FROM (SELECT *, unnest(['state_year', 'state', 'year', 'all']) AS grain FROM {sql.VALID_AMOUNT_RECORDS})
    GROUP BY 1, 2, 3"""


def teaching_hospital_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each teaching hospital's total amount, distinct payer count and top nature of payment by amount."""
    return breakdowns.summarize_hospitals(datasets.records(spark, data_dir))


TEACHING_HOSPITAL_TOTALS_SQL = f"""
    SELECT teaching_hospital_id,
        any_value(teaching_hospital_name ORDER BY name_count DESC, teaching_hospital_name) AS hospital_name,
        count(*) AS records, sum(amount) AS total, count(DISTINCT payer_id) AS payers,
        any_value(nature_of_payment ORDER BY round(nature_total, 2) DESC, nature_of_payment) AS top_nature
    FROM (
        SELECT *, count(*) OVER (PARTITION BY teaching_hospital_id, teaching_hospital_name) AS name_count,
            sum(amount) OVER (PARTITION BY teaching_hospital_id, nature_of_payment) AS nature_total
        FROM {sql.VALID_AMOUNT_RECORDS} WHERE teaching_hospital_id <> ''
    ) GROUP BY ALL"""


def product_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer's spend on the drugs and devices listed in its records."""
    return breakdowns.products(datasets.records(spark, data_dir))


PRODUCT_SPEND_SQL = f"""
    WITH named AS (
        SELECT payer_id, amount, list_distinct([
            nullif(lower(trim(name, ' ')), '')
            FOR name IN [product_name_1, product_name_2, product_name_3, product_name_4, product_name_5]
        ]) AS products
        FROM {sql.VALID_AMOUNT_RECORDS}
    )
    SELECT payer_id, product, count(*) AS records, sum(amount) AS named_total,
        sum(amount / greatest(len(products), 1)) AS split_total
    FROM (SELECT *, unnest(if(len(products) = 0, [NULL], products)) AS product FROM named) GROUP BY ALL"""

"""Rankings of natures of payment, specialties and physicians."""

from pyspark.sql import DataFrame, SparkSession

from remitflow.analytics import lookups, rankings
from remitflow.plans import sql_parts as sql
from remitflow.sources import datasets

_NATURE_COUNTS = "SELECT nature_of_payment, count(*) AS cnt FROM payments GROUP BY ALL"


def nature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all natures of payment by count, descending."""
    return rankings.top_natures_by_count(datasets.payments(spark, data_dir), k=None)


NATURE_COUNTS_SQL = sql.ranking(_NATURE_COUNTS, "cnt DESC, nature_of_payment")


def top_five_nature_by_count(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` natures of payment by count."""
    return rankings.top_natures_by_count(datasets.payments(spark, data_dir), k)


TOP_FIVE_NATURE_BY_COUNT_SQL = sql.ranking(
    _NATURE_COUNTS, "cnt DESC, nature_of_payment", 5
)


def nature_count_over_1000(
    spark: SparkSession, data_dir: str, threshold: float = 1000
) -> DataFrame:
    """Rank natures of payment by the number of payments above ``threshold``, descending."""
    return rankings.top_natures_by_count(
        lookups.filter_above_amount(datasets.payments(spark, data_dir), threshold),
        k=None,
    )


NATURE_COUNT_OVER_1000_SQL = sql.ranking(
    "SELECT nature_of_payment, count(*) AS cnt FROM payments WHERE amount > 1000 GROUP BY ALL",
    "cnt DESC, nature_of_payment",
)


def top_five_nature_by_total(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` natures of payment by total amount."""
    return rankings.top_natures_by_total(datasets.payments(spark, data_dir), k)


TOP_FIVE_NATURE_BY_TOTAL_SQL = sql.ranking(
    "SELECT nature_of_payment, sum(amount) AS total FROM payments GROUP BY ALL",
    "round(total, 2) DESC, nature_of_payment",
    5,
)


def top_five_nature_by_rounded_total(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` natures of payment by the sum of amounts rounded to whole dollars."""
    return rankings.top_natures_by_total(
        datasets.payments(spark, data_dir), k, rounded=True
    )


TOP_FIVE_NATURE_BY_ROUNDED_TOTAL_SQL = sql.ranking(
    "SELECT nature_of_payment, sum(round_even(amount, 0)) AS total FROM payments GROUP BY ALL",
    "total DESC, nature_of_payment",
    5,
)


def specialty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count and total per specialty, including null, ranked by total descending."""
    return rankings.top_specialties_by_total(datasets.payments(spark, data_dir), k=None)


SPECIALTY_TOTALS_SQL = sql.ranking(
    "SELECT physician_specialty, count(*) AS cnt, sum(amount) AS total FROM payments GROUP BY ALL",
    "round(total, 2) DESC, physician_specialty",
)


def top_five_specialty_by_rounded_total(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` non-null specialties by the sum of amounts rounded to whole dollars."""
    with_specialty = datasets.payments(spark, data_dir).filter(
        "physician_specialty IS NOT NULL"
    )
    return rankings.top_specialties_by_total(with_specialty, k, rounded=True)


TOP_FIVE_SPECIALTY_BY_ROUNDED_TOTAL_SQL = sql.ranking(
    """SELECT physician_specialty, count(*) AS cnt, sum(round_even(amount, 0)) AS total
    FROM payments WHERE physician_specialty IS NOT NULL GROUP BY ALL""",
    "total DESC, physician_specialty",
    5,
)


def top_five_physician_revenue(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` physician IDs by total amount received."""
    return rankings.top_physicians_by_revenue(datasets.payments(spark, data_dir), k)


TOP_FIVE_PHYSICIAN_REVENUE_SQL = sql.ranking(
    "SELECT physician_id, sum(amount) AS revenue FROM payments GROUP BY ALL",
    "round(revenue, 2) DESC, physician_id",
    5,
)


def top_physicians_per_specialty(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` physicians in each specialty by total amount received."""
    return rankings.physicians_per_specialty(datasets.payments(spark, data_dir), k)


TOP_PHYSICIANS_PER_SPECIALTY_SQL = """
    SELECT physician_specialty,
        row_number() OVER (
            PARTITION BY physician_specialty ORDER BY round(sum(amount), 2) DESC, physician_id
        )::INTEGER AS rank,
        physician_id, count(*) AS cnt, sum(amount) AS total
    FROM payments
    WHERE physician_id <> '' AND physician_specialty <> '' AND amount IS NOT NULL
    GROUP BY physician_specialty, physician_id
    QUALIFY rank <= 5"""

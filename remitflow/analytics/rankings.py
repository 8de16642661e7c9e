"""Top-k payment rankings. Unless noted otherwise, null and the empty string are ranked as separate groups.

With ``rounded=True``, each amount is rounded to whole dollars before summing. ``k=None`` ranks all groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.amounts import round_to_cents, round_to_dollars
from remitflow.functions.text import filled
from remitflow.operators.ranking import ranking_order, top, top_per_group


def totals(payments: DataFrame, group_col: str, rounded: bool = False) -> DataFrame:
    """Compute the payment count and total amount for each value of ``group_col``."""
    amount = round_to_dollars(F.col("amount")) if rounded else F.col("amount")
    return payments.groupBy(group_col).agg(_count(), F.sum(amount).alias("total"))


def top_natures_by_count(payments: DataFrame, k: int | None = 5) -> DataFrame:
    """Return the ``k`` most frequent natures of payment."""
    counts = payments.groupBy("nature_of_payment").agg(_count())
    return top(counts, ranking_order(F.col("cnt"), "nature_of_payment"), k)


def top_natures_by_total(
    payments: DataFrame, k: int | None = 5, rounded: bool = False
) -> DataFrame:
    """Return the top ``k`` natures of payment by total amount."""
    return _top_by_total(payments, "nature_of_payment", k, rounded).drop("cnt")


def top_specialties_by_total(
    payments: DataFrame, k: int | None = 5, rounded: bool = False
) -> DataFrame:
    """Return the top ``k`` specialties by total amount, with their payment counts."""
    return _top_by_total(payments, "physician_specialty", k, rounded)


def top_physicians_by_revenue(payments: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` physician ids by total amount received."""
    ranking = _top_by_total(payments, "physician_id", k, rounded=False)
    return ranking.select("rank", "physician_id", F.col("total").alias("revenue"))


def physicians_per_specialty(payments: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` highest-paid physicians per non-empty specialty, counting only payments in that specialty."""
    physician_totals = (
        payments.filter(
            filled("physician_id", "physician_specialty") & F.col("amount").isNotNull()
        )
        .groupBy("physician_specialty", "physician_id")
        .agg(_count(), F.sum("amount").alias("total"))
    )
    ranking = top_per_group(
        physician_totals,
        ["physician_specialty"],
        ranking_order(round_to_cents(F.col("total")), "physician_id"),
        k,
    )
    return ranking.select("physician_specialty", "rank", "physician_id", "cnt", "total")


def _count() -> Column:
    return F.count("*").alias("cnt")


def _top_by_total(
    payments: DataFrame, group_col: str, k: int | None, rounded: bool
) -> DataFrame:
    return top(
        totals(payments, group_col, rounded),
        ranking_order(round_to_cents(F.col("total")), group_col),
        k,
    )

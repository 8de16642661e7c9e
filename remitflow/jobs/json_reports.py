"""Query results for downstream applications, written as JSON Lines."""

import logging
import time
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.analytics import lookups
from remitflow.functions.amounts import round_to_cents, is_finite
from remitflow.jobs.together import run_concurrently
from remitflow.operators.columns import union_with_label
from remitflow.operators.ranking import ranking_order, add_rank
from remitflow.schemas import PAYMENT_COLUMNS
from remitflow.sources.payment_table import run_sql_at_location, read_payments
from remitflow.sources.scratch import materialize, materialize_with_count

log = logging.getLogger(__name__)

_SEARCH_FIELDS = ("_id", "nature_of_payment", "amount")
_TOP_SPECIALTIES_SQL = """
    SELECT physician_specialty, sum(amount) AS total
    FROM {payments}
    GROUP BY physician_specialty
    ORDER BY round(total, 2) DESC NULLS LAST, physician_specialty NULLS LAST
    LIMIT :k
"""


class SearchResult(NamedTuple):
    name: str
    found: DataFrame
    matches: int
    elapsed_ms: int


def top_specialties(
    spark: SparkSession, location: str, folder: str, k: int = 10
) -> DataFrame:
    """Write the top ``k`` specialties by total amount, including null, to a new folder in rank order."""
    totals = run_sql_at_location(spark, location, _TOP_SPECIALTIES_SQL, k=k)
    doc_json = F.to_json(
        F.struct("physician_specialty", _json_number("total")),
        {"ignoreNullFields": "false"},
    )
    sort_order = ranking_order(round_to_cents(F.col("total")), "physician_specialty")
    ranked = materialize(
        add_rank(totals, sort_order).withColumn("doc_json", doc_json), "specialties"
    )
    ranked.select("doc_json").write.text(folder)
    return ranked


def find(
    payments: DataFrame,
    condition: Column,
    fields: Sequence[str] = PAYMENT_COLUMNS,
    limit: int | None = None,
) -> DataFrame:
    """Return ``fields`` of the matching payments, plus a ``doc_json`` column that omits null fields.

    If ``limit`` is set, return only the first matches in key order.
    """
    matched = payments.filter(condition)
    if limit is not None:
        matched = matched.orderBy("_id").limit(limit)
    json_columns = (
        _json_number(name) if name == "amount" else F.col(name) for name in fields
    )
    return matched.select(
        *fields,
        F.to_json(F.struct(*json_columns), {"ignoreNullFields": "true"}).alias(
            "doc_json"
        ),
    )


def search(
    payments: DataFrame, name: str, condition: Column, folder: str
) -> SearchResult:
    """Write the matching payments to ``folder/name`` and log the match count and elapsed time."""
    start_time = time.monotonic()
    matched, match_count = materialize_with_count(
        find(payments, condition, _SEARCH_FIELDS), "search"
    )
    matched.select("doc_json").write.text(f"{folder}/{name}")
    result = SearchResult(
        name, matched, match_count, round((time.monotonic() - start_time) * 1000)
    )
    log.info("search %s: %d matches in %d ms", name, result.matches, result.elapsed_ms)
    return result


def run_search_report(
    spark: SparkSession, location: str, folder: str, threshold: float = 10_000
) -> DataFrame:
    """Search for payments of at least ``threshold`` and for February payments, returning one row per match."""
    payments = read_payments(spark, location)
    conditions = {
        "large": F.col("amount") >= threshold,
        "february": lookups.key_in_month(lookups.FEBRUARY),
    }
    results = run_concurrently(
        spark,
        *(partial(search, payments, *item, folder) for item in conditions.items()),
    )
    matches = {
        result.name: result.found.withColumn(
            "matches", F.lit(result.matches).cast("long")
        )
        for result in results
    }
    combined = union_with_label(matches, "search_name")
    return combined.select("search_name", *_SEARCH_FIELDS, "matches", "doc_json")


def _json_number(name: str) -> Column:
    """Replace NaN and infinity with null, since JSON cannot represent them as numbers."""
    return F.when(is_finite(F.col(name)), F.col(name)).alias(name)

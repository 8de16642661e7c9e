"""Payment lookups by amount, key, physician or payer. All filters support Parquet predicate pushdown."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.operators.columns import union_with_label
from remitflow.operators.ranking import top

# Default filter values for the standard reports.
DEFAULT_KEY_PREFIX = "98485"
DEFAULT_PHYSICIAN_ID = "214250"
FEBRUARY = "02"
FEBRUARY_PATTERN = "%_02/%"
DEFAULT_PAYER = "Brelmoth Remedies Company"
SECOND_PAYER = "Tavrosk Cardio Devices Inc."
PAYER_SEARCH_TERM = "Dental"

# Spark SQL equivalents of the lookups, for ``payment_table.run_sql`` and ``run_sql_at_location``.
KEY_PREFIX_SQL = """
    SELECT _id, physician_id, physician_specialty, amount FROM {payments} WHERE startswith(_id, :prefix)
"""
KEY_PATTERN_SQL = r"""
    SELECT _id, physician_id, physician_specialty, amount FROM {payments}
    WHERE _id LIKE replace(:pattern, '\\', '\\\\')
"""
KEY_MONTH_SQL = (
    "SELECT _id, amount FROM {payments} WHERE contains(_id, '_' || :month || '/')"
)
PAYER_EQUALS_SQL = (
    "SELECT _id, payer, amount, nature_of_payment FROM {payments} WHERE payer = :payer"
)
PAYER_CONTAINS_SQL = (
    "SELECT _id, amount, payer FROM {payments} WHERE contains(payer, :text)"
)

_KEY_LOOKUP_COLUMNS = ("_id", "physician_id", "physician_specialty", "amount")


def select_amounts(payments: DataFrame) -> DataFrame:
    """Select the key, physician id and amount of each payment."""
    return payments.select("_id", "physician_id", "amount")


def keys(payments: DataFrame) -> DataFrame:
    """Select the key and physician id of each payment."""
    return payments.select("_id", "physician_id")


def get_first_by_key(payments: DataFrame, k: int = 5) -> DataFrame:
    """Return the first ``k`` payments in ascending key order, with their rank."""
    return top(payments, [F.col("_id")], k)


def filter_above_amount(payments: DataFrame, threshold: float = 2000) -> DataFrame:
    """Return payments with an amount strictly greater than ``threshold``."""
    return payments.filter(F.col("amount") > threshold)


def filter_by_physician(
    payments: DataFrame, physician_id: str = DEFAULT_PHYSICIAN_ID
) -> DataFrame:
    """Return payments with an exact string match on ``physician_id``."""
    return payments.filter(F.col("physician_id") == physician_id)


def with_key_prefix(payments: DataFrame, prefix: str = DEFAULT_KEY_PREFIX) -> DataFrame:
    """Return payments whose key starts with ``prefix``. Note that '98485' also matches physician 984850."""
    return payments.filter(F.col("_id").startswith(prefix)).select(*_KEY_LOOKUP_COLUMNS)


def key_like(pattern: str) -> Column:
    """Build a LIKE predicate on the key: % matches any string, _ any single character, and the rest is literal."""
    # The check for the longest literal can be pushed down to the scan, so most rows skip regex evaluation.
    longest_literal = max(re.split("[%_]", pattern), key=len)
    return F.col("_id").contains(longest_literal) & F.col("_id").like(
        pattern.replace("\\", "\\\\")
    )


def with_key_pattern(payments: DataFrame, pattern: str = FEBRUARY_PATTERN) -> DataFrame:
    """Return payments whose key matches ``pattern``.

    Because _ is a wildcard, the default pattern also matches day 02 of every month.
    """
    return payments.filter(key_like(pattern)).select(*_KEY_LOOKUP_COLUMNS)


def key_in_month(month: str) -> Column:
    """Build a predicate that checks whether the date in the key starts with the two-digit ``month``."""
    return F.col("_id").contains(f"_{month}/")


def in_month(payments: DataFrame, month: str = FEBRUARY) -> DataFrame:
    """Return payments made in ``month`` of any year, based on the date in the key."""
    return payments.filter(key_in_month(month)).select("_id", "amount")


def of_payer(payments: DataFrame, payer: str = DEFAULT_PAYER) -> DataFrame:
    """Return payments whose payer name exactly matches ``payer``."""
    return payments.filter(F.col("payer") == payer).select(
        "_id", "payer", "amount", "nature_of_payment"
    )


def payer_contains(payments: DataFrame, text: str = PAYER_SEARCH_TERM) -> DataFrame:
    """Return payments whose payer name contains ``text`` (case-sensitive)."""
    return payments.filter(F.col("payer").contains(text)).select(
        "_id", "amount", "payer"
    )


def payer_names(payments: DataFrame) -> DataFrame:
    """Return the distinct payer names, including null and the empty string."""
    return payments.select("payer").distinct()


def build_payer_lookups(payments: DataFrame) -> dict[str, DataFrame]:
    """Build the standard payer lookups, keyed by name, from either the payments table or its payer index."""
    projected = payments.select("_id", "payer", "amount", "nature_of_payment")
    return {
        "first_payer": of_payer(payments, DEFAULT_PAYER),
        "second_payer": of_payer(payments, SECOND_PAYER),
        "contains": projected.filter(F.col("payer").contains(PAYER_SEARCH_TERM)),
        "distinct": payer_names(payments),
    }


def payer_lookup_rows(payments: DataFrame) -> DataFrame:
    """Union the results of ``build_payer_lookups``, labelling each row with its ``lookup_name``."""
    combined = union_with_label(build_payer_lookups(payments), "lookup_name")
    return combined.select("lookup_name", "payer", "_id", "amount", "nature_of_payment")


def key_and_amount_lookup_rows(payments: DataFrame) -> DataFrame:
    """Union the full rows matching the default key prefix with those above 2000, labelled by ``lookup_name``."""
    lookups = {
        "key_prefix": payments.filter(F.col("_id").startswith(DEFAULT_KEY_PREFIX)),
        "over_2000": filter_above_amount(payments, 2000),
    }
    return union_with_label(lookups, "lookup_name").select(
        "lookup_name", *payments.columns
    )

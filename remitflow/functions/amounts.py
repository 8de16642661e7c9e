"""Parsing and rounding of dollar amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JVM floating-point literal syntax. Spark's cast alone would also accept 'nan' and 'inf'.
_DECIMAL = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_HEXADECIMAL = r"0[xX](?:\p{XDigit}+(?:\.\p{XDigit}*)?|\.\p{XDigit}+)[pP][+-]?[0-9]+"
_NUMBER = rf"\A\s*[+-]?(?:(?:{_DECIMAL}|{_HEXADECIMAL})[dDfF]?|NaN|Infinity)\s*\z"


def is_number(text: Column) -> Column:
    """Check whether the text is numeric, ignoring surrounding whitespace. Returns false for null."""
    return text.isNotNull() & text.rlike(_NUMBER)


def parse_amount_strict(text: Column) -> Column:
    """Parse the text as a double, or return null if invalid. File loads reject or quarantine such rows."""
    return F.when(is_number(text), text.try_cast("double"))


def parse_amount_lenient(text: Column) -> Column:
    """Parse the text as a double, defaulting to 0.0 so that one invalid amount does not stop a stream."""
    return F.coalesce(parse_amount_strict(text), F.lit(0.0))


def round_to_dollars(amount: Column) -> Column:
    """Round half-even to whole dollars, like ``bround`` but without its per-row decimal arithmetic."""
    return F.rint(amount)


def round_to_cents(amount: Column) -> Column:
    """Round to cents, so that comparing two sums does not depend on floating-point summation order."""
    return F.round(amount, 2)


def is_finite(amount: Column) -> Column:
    """Check whether the amount is neither infinite nor NaN, which Spark sorts above infinity."""
    return (amount > float("-inf")) & (amount < float("inf"))


def is_positive(amount: Column) -> Column:
    """Check whether the amount is finite and greater than zero."""
    return (amount > 0) & (amount < float("inf"))

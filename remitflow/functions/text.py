"""String predicates and normalization helpers."""

from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def filled(*column_names: str) -> Column:
    """Check that all given columns are non-null and non-empty. File loads store missing text as null, streams as ''."""
    return reduce(
        and_, (F.col(name).isNotNull() & (F.col(name) != "") for name in column_names)
    )


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters in column names. Avoids the seconds ``lower`` spends loading Unicode tables per JVM."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_company_name(name: Column) -> Column:
    """Lowercase a company name and strip non-alphanumeric characters, preserving accented letters."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", "")


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    return F.array_remove(
        F.array(
            *(F.when(cond, name).otherwise("") for name, cond in conditions.items())
        ),
        "",
    )

"""Helpers for adding expensive computed columns and labelling unioned rows by source."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.dates import parse_date


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from re-evaluating its expression.

    Catalyst pushes a predicate through a projection by inlining the projected expression, which would
    run a parser twice. Exploding a single-element array adds a generator that blocks this pushdown.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def filter_dated_payments(payments: DataFrame) -> DataFrame:
    """Return payments with a valid date, adding the parsed date as ``paid_on``."""
    return computed_once(payments, "paid_on", parse_date(F.col("date_payment"))).filter(
        F.col("paid_on").isNotNull()
    )


def union_with_label(
    dfs_by_label: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames by column name, storing each one's label in ``label_col``. Missing columns are null."""
    labelled_dfs = (
        df.withColumn(label_col, F.lit(label)) for label, df in dfs_by_label.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )

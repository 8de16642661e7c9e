"""Ranking and top-k operators that reduce rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(score: Column, label_col: str) -> list[Column]:
    """Return the standard ranking order: score descending, then label ascending, with nulls last in both."""
    return [score.desc_nulls_last(), F.col(label_col).asc_nulls_last()]


def add_rank(
    df: DataFrame, order_by: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Prepend a 1-based row number as ``rank``. Intended for small inputs, such as one row per nature of payment."""
    return df.select(
        F.row_number()
        .over(Window.partitionBy(*within).orderBy(*order_by))
        .alias("rank"),
        "*",
    )


def top(df: DataFrame, order_by: Sequence[Column], k: int | None) -> DataFrame:
    """Return the top k rows with ranks; each task emits only its local top k. If k is None, rank all rows."""
    return add_rank(df if k is None else df.orderBy(*order_by).limit(k), order_by)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top k rows per group with ranks. Spark limits each group to k rows per task before the shuffle."""
    return add_rank(df, order_by, group_cols).filter(F.col("rank") <= k)


def max_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the maximum tuple of ``order_cols`` per key (nulls sort lowest), plus any extra aggregates."""
    grouped = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_cols)).alias("_greatest"), *extra_aggs
    )
    return grouped.select("*", "_greatest.*").drop("_greatest")


def argmax(score: Column, label: Column, value: Column | None = None) -> Column:
    """Aggregate to a struct with the label and value of the highest-scoring row, breaking ties by smallest label.

    Rows with a null score or label are ignored. NaN ranks above every number, matching Spark's sort order.
    """
    entry = F.struct(
        (~F.isnan(score)).alias("is_number"),
        (-score).alias("shortfall"),
        label.alias("label"),
        (score if value is None else value).alias("value"),
    )
    return F.min(F.when(score.isNotNull() & label.isNotNull(), entry))

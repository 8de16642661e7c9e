"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow.operators.joins import join_summary

# Values within a bucket differ by less than 0.3%, and all doubles fit in about half a million buckets.
BUCKETS_PER_DOUBLING = 256


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return each group's value at rank ceil(q * n) for each named quantile q. Values must be finite and positive.

    A log-scale histogram locates the bucket containing each target rank, so only the
    distinct values in those buckets need to be sorted.
    """
    counts = df.groupBy(group_col, value_col).agg(F.count("*").alias("repeats"))
    counts = counts.withColumn(
        "bucket", F.floor(F.log2(value_col) * BUCKETS_PER_DOUBLING)
    )

    def reaches_quantile(position: Column, q: Fraction) -> Column:
        return position * q.denominator >= F.col("n") * q.numerator

    group_window = Window.partitionBy(group_col)
    offset, size = F.col("before"), F.col("size")
    contains_quantile = [
        ~reaches_quantile(offset, q) & reaches_quantile(offset + size, q)
        for q in quantiles.values()
    ]
    buckets = (
        counts.groupBy(group_col, "bucket")
        .agg(F.sum("repeats").alias("size"))
        .withColumn("before", F.sum(size).over(group_window.orderBy("bucket")) - size)
        .withColumn("n", F.sum(size).over(group_window))
        .filter(F.array_contains(F.array(*contains_quantile), True))
    )
    position = offset + F.sum("repeats").over(
        Window.partitionBy(group_col, "bucket").orderBy(value_col)
    )
    return (
        join_summary(counts, buckets, [group_col, "bucket"])
        .withColumn("position", position)
        .groupBy(group_col)
        .agg(
            *(
                F.min(
                    F.when(reaches_quantile(F.col("position"), q), F.col(value_col))
                ).alias(name)
                for name, q in quantiles.items()
            )
        )
    )

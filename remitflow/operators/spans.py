"""Gap-based sessionization: group events into spans, such as sessions or contact periods.

A span has the columns ``first`` and ``last`` (integers, e.g. days or microseconds), ``events`` and ``total``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def aggregate_slice_spans(
    events: DataFrame,
    key_cols: Sequence[str],
    event_time: Column,
    amount: Column,
    gap: int,
) -> DataFrame:
    """Pre-aggregate events into time buckets of width ``gap``. A key's events in one bucket always share a span.

    This is a plain aggregation that reduces even a hot key to one row per bucket.
    """
    return (
        events.groupBy(
            *key_cols,
            (event_time - F.pmod(event_time, F.lit(max(gap, 1)))).alias("slice")
        )
        .agg(
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
            F.count("*").alias("events"),
            F.sum(amount).alias("total"),
        )
        .drop("slice")
    )


def merge_spans(spans: DataFrame, key_cols: Sequence[str], gap: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart."""
    ordered_window = Window.partitionBy(*key_cols).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("starts", F.col("first") - max_previous_end > gap)
        .withColumn("span", F.count_if("starts").over(ordered_window))
        .groupBy(*key_cols, "span")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
            F.sum("total").alias("total"),
        )
        .drop("span")
    )

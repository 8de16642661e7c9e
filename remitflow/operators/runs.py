"""Find runs of consecutive equal values per key without shuffling all of a key's events to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitflow.operators.joins import join_summary, semi_join, anti_join
from remitflow.operators.partitions import shuffle_partitions
from remitflow.sources.scratch import cached, materialize


def value_runs(
    events: DataFrame,
    key_col: str,
    time_col: str,
    tie_breakers: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per run: key, ``run`` (1-based), ``value``, ``start``, ``end`` (next run's start) and ``events``.

    The key and ``value`` must be non-null. Events are range-partitioned evenly by key, time and tie
    breakers, which splits a hot key even if all its events share a timestamp. Runs are computed within
    each partition (``slice``). Only a partition's first and last runs can cross a boundary, so only
    those are merged; interior runs are just renumbered with an offset.
    """
    # Cache the input because Spark scans it an extra time to sample the range boundaries.
    with cached(events):
        partitioned = events.repartitionByRange(
            num_partitions or shuffle_partitions(events),
            key_col,
            time_col,
            *tie_breakers
        )
        with_partition_id = partitioned.withColumn("slice", F.spark_partition_id())
        local_runs = materialize(
            _runs_within_slices(with_partition_id, key_col, time_col, tie_breakers),
            "runs",
        )
    boundary_runs = materialize(_number_boundary_runs(local_runs, key_col), "runs")
    merged_runs = boundary_runs.groupBy(key_col, "run", "value").agg(
        F.min("start").alias("start"),
        F.max_by("end", "slice").alias("end"),
        F.sum("events").alias("events"),
    )
    offsets = boundary_runs.filter(F.col("local_run") == 1).select(
        key_col, "slice", (F.col("run") - 1).alias("runs_before")
    )
    interior_runs = join_summary(
        anti_join(local_runs, boundary_runs, [key_col, "slice", "local_run"]),
        offsets,
        [key_col, "slice"],
        "left",
    )
    interior_runs = interior_runs.withColumn(
        "run", F.coalesce("runs_before", F.lit(0)) + F.col("local_run")
    )
    return merged_runs.unionByName(interior_runs.select(*merged_runs.columns))


def _runs_within_slices(
    events: DataFrame, key_col: str, time_col: str, tie_breakers: Sequence[str]
) -> DataFrame:
    slice_window = Window.partitionBy(key_col, "slice")
    ordered_window = slice_window.orderBy(time_col, *tie_breakers)
    return (
        events.withColumn(
            "starts", ~F.col("value").eqNullSafe(F.lag("value").over(ordered_window))
        )
        .withColumn("local_run", F.count_if("starts").over(ordered_window))
        .groupBy(key_col, "slice", "local_run", "value")
        .agg(F.min(time_col).alias("start"), F.count("*").alias("events"))
        .withColumn("end", F.lead("start").over(slice_window.orderBy("local_run")))
    )


def _number_boundary_runs(local_runs: DataFrame, key_col: str) -> DataFrame:
    """For each key that starts a partition, assign global run numbers to its first and last run in every partition."""
    is_first = F.col("local_run") == 1
    is_last = F.col("end").isNull()
    key_window = Window.partitionBy(key_col).orderBy("slice", "local_run")
    value_changed = ~F.col("value").eqNullSafe(F.lag("value").over(key_window))
    first_keys = materialize(
        local_runs.groupBy("slice").agg(F.min(key_col).alias(key_col)), "keys"
    )
    return (
        semi_join(local_runs.filter(is_first | is_last), first_keys, [key_col])
        .withColumn(
            "step",
            F.when(is_first, value_changed.cast("long")).otherwise(
                F.col("local_run") - 1
            ),
        )
        .withColumns(
            {
                "run": F.sum("step").over(key_window),
                "end": F.coalesce("end", F.lead("start").over(key_window)),
            }
        )
    )

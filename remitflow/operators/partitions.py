"""Repartitioning helpers for stages that are expensive relative to their input size."""

from pyspark.sql import DataFrame


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition ``df`` by ``columns`` into a fixed number of partitions.

    Adaptive query execution coalesces partitions by input size, so it would otherwise assign a small
    input to a single task even if each row later expands into hundreds.
    """
    return df.repartition(shuffle_partitions(df), *columns)

"""Null-safe joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key summary onto a potentially skewed DataFrame using null-safe equality.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
    and no downstream operator relies on its partitioning. A plain join with an aggregate on the same key
    meets neither condition. A null-safe join is partitioned by derived expressions rather than the raw
    join key, so it meets both. AQE can also broadcast the summary if it is small at runtime.
    """
    key_aliases = {name: f"_their_{name}" for name in on}
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows with a null-safe match in ``keys``, which must not be skewed on the join key."""
    return join_summary(df, keys.select(*on), on, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows with no null-safe match in ``keys``, which must not be skewed on the join key."""
    return join_summary(df, keys.select(*on), on, "left_anti")

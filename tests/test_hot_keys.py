"""Check that operators that split hot keys match the plain window queries they replace."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from remitflow.analytics import stream_quality, versions
from remitflow.operators.joins import join_summary
from remitflow.operators.quantiles import exact_quantiles
from remitflow.plans.message_audits import (
    PAYMENT_VERSION_HISTORY_SQL,
    TOPIC_OFFSET_AUDIT_SQL,
)
from remitflow.sources import datasets
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import csv_line, message, write_tables


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write a skewed dataset in which most messages update one payment, switching between two amounts."""
    rng = random.Random(10)
    messages = [
        message(
            csv_line(rng.choice("1112"), record_id=rng.choice("11111112")),
            offset,
            rng.randrange(300),
        )
        for offset in rng.sample(range(-100, 5000), 1500)
    ]
    return write_tables(tmp_path_factory.mktemp("hot"), payment_messages=messages)


@pytest.mark.parametrize("slices", [1, 43, 300])
def test_version_history_is_independent_of_slice_count(spark, hot_dir, slices):
    history = versions.build_version_history(datasets.messages(spark, hot_dir), slices)
    assert_matches_sql(history, hot_dir, PAYMENT_VERSION_HISTORY_SQL)


def test_version_history_handles_duplicates_with_same_timestamp(spark, tmp_path):
    messages = [
        message(csv_line("2" if offset % 250 == 0 else "1"), offset)
        for offset in range(1000)
    ]
    data_dir = write_tables(tmp_path, payment_messages=messages)
    assert_matches_sql(
        versions.build_version_history(datasets.messages(spark, data_dir), 20),
        data_dir,
        PAYMENT_VERSION_HISTORY_SQL,
    )


@pytest.mark.parametrize("block_size", [1, 64, 1 << 30])
def test_lateness_is_independent_of_block_size(spark, hot_dir, block_size):
    audit = stream_quality.audit_offsets(
        datasets.messages(spark, hot_dir), block_size=block_size
    )
    assert_matches_sql(audit, hot_dir, TOPIC_OFFSET_AUDIT_SQL)


def test_quantiles_are_exact(spark):
    rng = random.Random(11)
    groups = {
        str(n): [rng.lognormvariate(0, 50) for _ in range(n)] for n in range(1, 12)
    }
    groups[None] = [rng.randrange(100_000, 100_900) / 100 for _ in range(5000)] + [
        5e-324,
        1.7e308,
    ]
    probabilities = {"low": Fraction(1, 4), "high": Fraction(3, 4), "top": Fraction(1)}
    df = spark.createDataFrame(
        [(group, value) for group in groups for value in groups[group]],
        "g string, v double",
    )
    expected = [
        (
            group,
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in probabilities.values()
            ),
        )
        for group, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, "g", "v", probabilities), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_summary_splits_skewed_partition(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    df = spark.range(100_000, numPartitions=8).withColumn("key", skewed_key)
    aggregated = (
        join_summary(df, df.groupBy("key").count(), ["key"], how).groupBy("key").max()
    )
    assert len(aggregated.collect()) == 10_000
    assert "skew=true" in aggregated._jdf.queryExecution().executedPlan().toString()

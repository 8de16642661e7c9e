"""Check that writes, reads and lookups shuffle the changed rows rather than the full table."""

from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from remitflow.jobs import retire
from remitflow.schemas import MESSAGE_ORDER
from remitflow.sources import keyed_table, tables
from remitflow.sources.index import SecondaryIndex, answer
from remitflow.sources.keyed_table import KeyedTable, build_signed_changes
from remitflow.sources.payment_table import create_payment_table
from remitflow.streaming.totals import NatureTotals
from tests.compare import assert_same_rows, collect_rows

STORED_ROW_COUNT = 20_000


@pytest.fixture(autouse=True)
def as_if_large(settings, monkeypatch):
    """Lower the size thresholds to simulate a table with too many keys to broadcast."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(keyed_table, "PLAIN_JOIN_BYTES", 0, raising=False)
    monkeypatch.setattr(keyed_table, "NEGLIGIBLE_BYTES", 0)
    monkeypatch.setattr(keyed_table, "MIN_FILE_BYTES", 0)
    monkeypatch.setattr(keyed_table, "MAX_PUSHED_KEYS", 10)


@pytest.fixture
def table(spark, tmp_path):
    new_table = KeyedTable.create(
        spark, f"{tmp_path}/table", "key bigint, value string", ["key"]
    )
    new_table.put(create_key_range_df(spark, 0, STORED_ROW_COUNT, "old"))
    return new_table


def create_key_range_df(spark, start, stop, value):
    """Create a DataFrame with keys in ``[start, stop)``, replacing key 0 with null."""
    return spark.range(start, stop, 1, 2).select(
        F.nullif("id", F.lit(0)).alias("key"), F.lit(value).alias("value")
    )


def payments(spark, count, physician_id, nature):
    """Create a DataFrame of two-dollar payments with sequential record IDs starting at 0."""
    keys_df = spark.range(0, count, 1, 2).select(
        F.format_string(f"{physician_id}_03/04/2023_%d", "id").alias("_id")
    )
    return keys_df.withColumns(
        {"amount": F.lit(2.0), "nature_of_payment": F.lit(nature)}
    )


@contextmanager
def shuffled(spark):
    """Count shuffle records written by jobs in the block, setting ``rows`` on the yielded object at exit."""
    spark_context = spark.sparkContext
    tag = uuid4().hex
    metrics = SimpleNamespace()
    spark_context.addJobTag(tag)
    try:
        yield metrics
    finally:
        spark_context.removeJobTag(tag)
    jvm_context = spark_context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark_context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    # Ignore stages with no info: long-running sessions evict skipped stages from the status store first.
    stage_ids = filter(
        spark_context.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    metrics.rows = sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def test_read_after_many_changes_does_not_shuffle_base(spark, table):
    table.put(create_key_range_df(spark, -100, 300, "new"))
    table.apply_changes(
        build_signed_changes(
            create_key_range_df(spark, 200, 400, None),
            create_key_range_df(spark, 100, 200, "newer"),
        )
    )
    with shuffled(spark) as metrics:
        actual = collect_rows(table.read())
    key_ranges = {
        "new": range(-100, 100),
        "newer": range(100, 200),
        "old": range(400, STORED_ROW_COUNT),
    }
    expected = {
        key or None: value for value, keys in key_ranges.items() for key in keys
    }
    assert dict(actual) == expected and len(actual) == len(expected)
    assert 0 < metrics.rows < STORED_ROW_COUNT / 4


def test_saturated_key_filter_does_not_drop_rows(spark, table, monkeypatch):
    monkeypatch.setattr("remitflow.operators.key_filter.MAX_BLOCKS", 2)
    table.put(create_key_range_df(spark, 1, 300, "new"))
    assert_same_rows(
        table.read(),
        [
            (key or None, "new" if 0 < key < 300 else "old")
            for key in range(STORED_ROW_COUNT)
        ],
    )


def test_single_large_write_does_not_rewrite_larger_base(spark, table):
    base_files = set(table.read().inputFiles())
    with shuffled(spark) as metrics:
        table.put(create_key_range_df(spark, 0, STORED_ROW_COUNT // 3, "new"))
    assert metrics.rows == 0 and base_files < set(table.read().inputFiles())


def test_upsert_larger_than_base_limits_rows_per_sort_task(spark, table, monkeypatch):
    max_rows = STORED_ROW_COUNT // (2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(tables, "MAX_SORTED_ROWS", max_rows, raising=False)
    monkeypatch.setattr(tables, "MIN_FILE_BYTES", 1)
    table.upsert(
        create_key_range_df(spark, 0, STORED_ROW_COUNT, None).withColumn(
            "value", F.hex(F.xxhash64("key"))
        )
    )
    rows_per_file = dict(
        collect_rows(table.read().groupBy(F.col("_metadata.file_name")).count())
    )
    assert (
        sum(rows_per_file.values()) == STORED_ROW_COUNT
        and max(rows_per_file.values()) <= max_rows
    )


def test_index_updates_and_queries_do_not_shuffle_full_index(spark, table, tmp_path):
    SecondaryIndex.create(table, f"{tmp_path}/by_value", "value")
    with shuffled(spark) as update_metrics:
        table.put(create_key_range_df(spark, 0, 300, "passing"))
    table.apply_changes(
        build_signed_changes(
            create_key_range_df(spark, 0, 300, None),
            create_key_range_df(spark, 0, 100, "new"),
        )
    )
    with shuffled(spark) as query_metrics:
        counts_df = answer(table, lambda df: df.groupBy("value").count())
        assert dict(collect_rows(counts_df)) == {
            "new": 100,
            "old": STORED_ROW_COUNT - 300,
        }
    assert all("/by_value/" in path for path in counts_df.inputFiles())
    assert update_metrics.rows == 0 and query_metrics.rows < STORED_ROW_COUNT / 4


def test_bulk_key_lookup_handles_duplicates_nulls_and_narrower_types(spark, table):
    table.apply_changes(
        build_signed_changes(
            create_key_range_df(spark, 100, 200, None),
            create_key_range_df(spark, 0, 100, "new"),
        )
    )
    keys_df = create_key_range_df(spark, -50, 300, None).select(
        F.col("key").cast("int")
    )
    expected = [(key or None, "new") for key in range(100)] + [
        (key, "old") for key in range(200, 300)
    ]
    with shuffled(spark) as metrics:
        assert_same_rows(table.lookup(keys_df.union(keys_df)), expected)
    assert metrics.rows < STORED_ROW_COUNT / 4


def test_totals_sync_after_large_batch_does_not_shuffle_table(spark, tmp_path):
    table = create_payment_table(spark, f"{tmp_path}/table")
    table.put(payments(spark, STORED_ROW_COUNT, "7", "Meals"))
    totals = NatureTotals(table, f"{tmp_path}/totals")
    table.put(payments(spark, 300, "7", "Travel"))
    with shuffled(spark) as metrics:
        totals.sync()
    assert_same_rows(
        totals.read(),
        [
            ("Meals", STORED_ROW_COUNT - 300, 2.0 * (STORED_ROW_COUNT - 300)),
            ("Travel", 300, 600.0),
        ],
    )
    assert metrics.rows < STORED_ROW_COUNT / 4


def test_retire_rekeyed_does_not_shuffle_records_without_messages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(retire, "PLAIN_JOIN_BYTES", 0, raising=False)
    table = create_payment_table(spark, f"{tmp_path}/table")
    corrected_df = payments(spark, 100, "8", "Meals")
    table.put(payments(spark, STORED_ROW_COUNT, "7", "Meals"))
    table.put(corrected_df)
    archive = retire.RetiredPaymentArchive(table, f"{tmp_path}/archive")
    expected_key_pairs = [
        (f"7_03/04/2023_{record_id}", f"8_03/04/2023_{record_id}")
        for record_id in range(100)
    ]
    for _ in range(2):
        with shuffled(spark) as metrics:
            archive.retire_rekeyed(
                corrected_df.select(
                    "_id", *(F.lit(0).alias(name) for name in MESSAGE_ORDER)
                )
            )
        assert_same_rows(
            archive.read().select("_id", "replaced_by"), expected_key_pairs
        )
        assert metrics.rows < STORED_ROW_COUNT / 4
    assert table.read().count() == STORED_ROW_COUNT

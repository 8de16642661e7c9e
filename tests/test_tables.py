"""Tests for keyed tables, append-only tables and the secondary index."""

import itertools
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from remitflow.jobs.index_benefit import measure_query_cost
from remitflow.plans import ingestion, lookups, sql_parts
from remitflow.sources import datasets, tables
from remitflow.sources.index import SecondaryIndex
from remitflow.sources.keyed_table import KeyedTable, build_signed_changes
from remitflow.sources.payment_table import (
    create_payment_table,
    index_by_payer,
    query_payments,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import create_df, make_payment

KEY_VALUE_SCHEMA = "key string, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable.create(
        spark, str(tmp_path / "a table"), KEY_VALUE_SCHEMA, ["key"]
    )


def pairs(spark, values):
    return create_df(
        spark,
        [{"key": key, "value": value} for key, value in dict(values).items()],
        KEY_VALUE_SCHEMA,
    )


def create_key_value_df(spark, num_rows):
    return spark.range(num_rows).select(
        F.hex(F.xxhash64("id")).alias("key"), F.col("id").alias("value")
    )


def get_input_dirs(df):
    return {path.rpartition("/")[0] for path in df.inputFiles()}


def read_table_as_dict(table):
    rows = collect_rows(table.read())
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_create_rejects_existing_table_with_different_key(spark, table):
    with pytest.raises(FileExistsError):
        KeyedTable.create(
            spark, table.location, KEY_VALUE_SCHEMA, ["value"], exist_ok=True
        )


def test_upsert_replaces_entire_row(spark, table):
    table.upsert(pairs(spark, {"a": 9, "b": 9, None: 9}))
    table.upsert(pairs(spark, {"a": None, None: 1, "": 2}))
    assert read_table_as_dict(table) == {"a": None, "b": 9, None: 1, "": 2}


def test_upsert_keeps_latest_row_per_key_by_order_column(spark, table):
    table.upsert(
        spark.createDataFrame(
            [("a", 9, 1), ("a", 5, 3), ("a", 7, None)], f"{KEY_VALUE_SCHEMA}, n int"
        ),
        order=["n"],
    )
    assert read_table_as_dict(table) == {"a": 5}


def test_random_writes_merges_and_compactions_match_dict_model(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_FAN_IN", 2)
    rng, keys, model, snapshots = random.Random(3), [None, "", *"abcdefgh"], {}, {0: {}}
    for step in range(12):
        deletes, upserts = dict.fromkeys(rng.sample(keys, 3)), dict.fromkeys(
            rng.sample(keys, 4), step
        )
        table.apply_changes(
            build_signed_changes(pairs(spark, deletes), pairs(spark, upserts))
        )
        model = {
            key: value for key, value in model.items() if key not in deletes
        } | upserts
        if step % 5 == 4:
            table.compact()
        snapshots[table.version()] = model
        assert read_table_as_dict(table) == model
        lookup_keys = rng.sample(keys, 4)
        matched_df = table.lookup(
            pairs(spark, dict.fromkeys(lookup_keys)).select("key")
        )
        assert dict(collect_rows(matched_df)) == {
            key: model[key] for key in lookup_keys if key in model
        }

    for start, end in itertools.pairwise(sorted(snapshots)[::4]):
        changes = collect_rows(table.changes_between(start, end))
        old, new = (
            {key: value for key, value, sign in changes if sign == target_sign}
            for target_sign in (-1, 1)
        )
        assert old.items() <= snapshots[start].items()
        assert {
            key: value for key, value in snapshots[start].items() if key not in old
        } | new == snapshots[end]
        assert dict(collect_rows(table.read(start))) == snapshots[start]
        latest_changes = collect_rows(table.outcomes_between(start, end))
        assert {key: value for key, value, sign in latest_changes if sign == 1} == new
        assert {
            key for key, _, sign in latest_changes if sign == -1
        } >= old.keys() - new.keys()


@pytest.mark.parametrize("earlier_rows", [0, 200_000])
def test_small_upserts_do_not_rewrite_bulk_load(spark, table, earlier_rows):
    if earlier_rows:
        table.put(create_key_value_df(spark, earlier_rows))
    table.put(create_key_value_df(spark, 20_000))
    bulk_load_dirs = get_input_dirs(table.read())
    for n in range(17):
        table.upsert(pairs(spark, {"small": n}))
    assert (
        bulk_load_dirs < get_input_dirs(table.read())
        and len(get_input_dirs(table.read())) < 6
    )
    assert collect_rows(table.read().filter("key = 'small'")) == [("small", 16)]


def test_bulk_load_into_small_table_is_compacted_into_base(spark, table, monkeypatch):
    monkeypatch.setattr("remitflow.sources.keyed_table.NEGLIGIBLE_BYTES", 1 << 20)
    table.upsert(pairs(spark, {"small": 1}))
    table.put(create_key_value_df(spark, 100_000))
    assert len(get_input_dirs(table.read())) == 1 and table.read().count() == 100_001


def test_concurrent_upserts_do_not_lose_rows(spark, table):
    def upsert_row(n):
        KeyedTable(spark, table.location).upsert(pairs(spark, {str(n): n}))

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(upsert_row, range(12)))
    assert read_table_as_dict(table) == {str(n): n for n in range(12)}


def test_compaction_is_skipped_below_min_change_threshold(spark, table):
    table.upsert(pairs(spark, {str(n): n for n in range(20_000)}))
    table.upsert(pairs(spark, {"1": 0}))
    version = table.version()
    table.compact(min_change=0.5)
    assert table.version() == version
    table.compact(min_change=0.001)
    assert table.version() == version + 1


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_compacted_files_hold_disjoint_key_ranges(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    compacted_df = ingestion.compact_table_by_key(spark, data_dir)
    assert_matches_sql(
        compacted_df.drop("file_name"),
        data_dir,
        sql_parts.upsert(sql_parts.latest_messages()),
    )
    key_ranges = sorted(
        collect_rows(
            compacted_df.groupBy("file_name")
            .agg(F.min("_id"), F.max("_id"))
            .drop("file_name")
        )
    )
    assert all(
        previous[1] < current[0] for previous, current in itertools.pairwise(key_ranges)
    )
    assert len(key_ranges) > 1 or folder == "awkward_dir"


def test_key_lookup_scans_small_fraction_of_compacted_table(spark, large_dir):
    table = datasets.copy_payments_table(spark, large_dir)
    table.compact()
    target_rows = table.read().take(2)
    cost = measure_query_cost(
        table.lookup(
            create_df(spark, [row.asDict() for row in target_rows]).select("_id")
        )
    )
    assert cost.matches == 2
    assert cost.rows_read < table.read().count() / 20


def test_scattered_key_lookup_reads_about_one_page_per_key(spark, large_dir):
    table = datasets.copy_payments_table(spark, large_dir)
    table.compact()
    target_rows = table.read().orderBy(F.xxhash64("_id")).take(20)
    cost = measure_query_cost(
        table.lookup(
            create_df(spark, [row.asDict() for row in target_rows]).select("_id")
        )
    )
    assert cost.matches == 20
    assert (
        cost.rows_read
        <= 21 * tables.SORTED_FILE_OPTIONS["parquet.page.row.count.limit"]
    )


def test_bulk_lookup_reads_at_most_one_page_per_distinct_key(spark, table):
    table.put(create_key_value_df(spark, 2_000_000).repartitionByRange(8, "key"))
    keys_df = create_key_value_df(spark, 1000).select(
        F.explode(F.array_repeat("key", 20)).alias("key")
    )
    cost = measure_query_cost(table.lookup(keys_df))
    assert cost.matches == 1000
    assert (
        cost.rows_read
        <= 1000 * tables.SORTED_FILE_OPTIONS["parquet.page.row.count.limit"]
    )


def test_index_returns_same_match_counts_and_scans_fewer_rows(spark, large_dir):
    costs = {
        row.lookup_name: row
        for row in lookups.payer_index_benefit(spark, large_dir).collect()
    }
    assert all(cost.index_matches == cost.table_matches > 0 for cost in costs.values())
    assert (
        costs["first_payer"].share_read < 0.1 and costs["second_payer"].share_read < 0.1
    )


def test_index_syncs_changes_from_any_writer(spark, awkward_dir, tmp_path):
    table = datasets.copy_payments_table(spark, awkward_dir)
    index = index_by_payer(table, str(tmp_path))
    table.upsert(
        create_df(
            spark, [make_payment(100, payer="Moved"), make_payment(555, payer=None)]
        )
    )
    table.compact()
    table.upsert(create_df(spark, [make_payment(101, payer="")]))
    for _ in range(2):
        SecondaryIndex(table, str(tmp_path)).sync()
        assert_same_rows(index.read(), table.read().select(*index.read().columns))
    assert datasets.payments(spark, awkward_dir).filter("payer = 'Moved'").isEmpty()


@pytest.mark.parametrize(
    ("statement", "uses_index"),
    [
        ("SELECT _id, amount FROM {rows} WHERE payer = 'Moved'", True),
        ("SELECT DISTINCT payer FROM {rows}", True),
        ("SELECT _id FROM {rows} WHERE amount > 2000", False),
        ("SELECT hash(*) FROM {rows} WHERE payer = 'Moved'", False),
        (
            "SELECT (SELECT max(date_payment) FROM {rows}) FROM {rows} WHERE payer = 'Moved'",
            False,
        ),
    ],
)
def test_query_uses_index_when_applicable(
    spark, awkward_dir, tmp_path, statement, uses_index
):
    table = datasets.copy_payments_table(spark, awkward_dir)
    index_by_payer(table, f"{tmp_path}/by_payer")
    table.upsert(create_df(spark, [make_payment(100, payer="Moved")]))
    result_df = query_payments(
        spark, table.location, lambda df: spark.sql(statement, rows=df)
    )
    assert {"/by_payer/" in input_dir for input_dir in get_input_dirs(result_df)} == {
        uses_index
    }
    assert_same_rows(result_df, spark.sql(statement, rows=table.read()))


def test_index_reads_are_up_to_date_and_ignore_writes_to_table_copy(
    spark, tmp_path, monkeypatch
):
    table = create_payment_table(spark, f"{tmp_path}/table")
    index = index_by_payer(table, f"{tmp_path}/index")
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "follow", lambda *_: None)
        table.upsert(create_df(spark, [make_payment(1)]))
    table_copy = create_payment_table(spark, f"{tmp_path}/copy", table.location)
    table_copy.upsert(create_df(spark, [make_payment(2)]))
    assert collect_rows(index.read().select("_id")) == [("7_03/04/2023_1",)]


def test_index_rejects_different_source_table(spark, awkward_dir, tmp_path):
    index_by_payer(datasets.copy_payments_table(spark, awkward_dir), str(tmp_path))
    with pytest.raises(ValueError, match="not a finished index"):
        SecondaryIndex(datasets.copy_payments_table(spark, awkward_dir), str(tmp_path))

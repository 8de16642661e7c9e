"""Tests for batch loads: CSV ingestion, idempotency and recovery from interrupted runs."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from remitflow import schemas
from remitflow.jobs.audits import audit_records, quarantine_messages
from remitflow.jobs.file_load import (
    ValidatedBatch,
    load_files,
    load_good_lines,
    refused_files,
)
from remitflow.jobs.ledger import LoadLedger
from remitflow.jobs.record_load import (
    InvalidAmountError,
    convert_records,
    merge_records,
)
from remitflow.operators.files import parse_wide_records
from remitflow.operators.messages import RejectedMessageError
from remitflow.plans import file_loads, record_loads
from remitflow.sources import datasets
from remitflow.sources.csv_files import FileCatalog, read_lines
from remitflow.sources.keyed_table import KeyedTable
from remitflow.sources.payment_table import scratch_payment_table
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import HEADER, csv_line, make_file_lines, create_df, message


@pytest.fixture
def lines(spark, awkward_dir):
    return datasets.lines(spark, awkward_dir)


@pytest.fixture
def table(spark, awkward_dir):
    return datasets.copy_payments_table(spark, awkward_dir)


def test_lines_are_numbered_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 4096,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    files = {
        "a b+%41[1].csv": [f"é{n}" * (n % 7) for n in range(3000)],
        "b.csv": ["x", "", "y"],
        "c.csv.gz": ["z", "z"],
    }
    (tmp_path / "in").mkdir()
    for mtime, (name, texts) in enumerate(files.items()):
        content = "".join(f"{text}\r\n" for text in texts).encode()
        (tmp_path / "in" / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
        os.utime(tmp_path / "in" / name, (mtime, mtime))
    actual = read_lines(
        FileCatalog(spark, f"{tmp_path}/catalog").register(f"{tmp_path}/in")
    )
    expected = [
        tuple(line.values())
        for n, texts in enumerate(files.values(), 1)
        for line in make_file_lines(n, *texts)
    ]
    assert_same_rows(actual, expected)


def test_file_ids_are_stable_and_modified_file_gets_new_id(spark, tmp_path):
    def write_and_register(name, mtime):
        (tmp_path / name).write_text(HEADER)
        os.utime(tmp_path / name, (mtime, mtime))
        entries = FileCatalog(spark, f"{tmp_path}/catalog").register(
            f"{tmp_path}/*.csv"
        )
        return {
            os.path.basename(entry.path): entry.file_id for entry in entries.collect()
        }

    assert write_and_register("b.csv", 10) == {"b.csv": 1}
    assert write_and_register("a.csv", 5) == {"b.csv": 1, "a.csv": 2}
    assert write_and_register("b.csv", 20) == {"a.csv": 2, "b.csv": 3}


def test_rejected_file_is_logged_and_not_loaded(spark, caplog):
    file_lines = make_file_lines(
        1, HEADER, csv_line(), csv_line("N/A")
    ) + make_file_lines(2, HEADER, csv_line(record_id="2"))
    table = scratch_payment_table(spark)
    load_files(create_df(spark, file_lines, schemas.LINE_SCHEMA), table)
    assert collect_rows(table.read().select("_id")) == [("7_03/04/2023_2",)]
    assert [
        "'file_id': 1" in line and "'first_bad_line': 3" in line
        for line in caplog.messages
    ] == [True]


def test_all_rejections_are_recorded_before_upsert(spark, caplog, monkeypatch):
    file_lines = [
        line
        for file_id in range(130)
        for line in make_file_lines(file_id, HEADER, csv_line("N/A"))
    ]
    table = scratch_payment_table(spark)
    rejections = []
    monkeypatch.setattr(
        table,
        "upsert",
        lambda *_, **__: rejections.extend(refused_files(table).read().collect()),
    )
    load_files(
        create_df(
            spark,
            file_lines + make_file_lines(130, HEADER, csv_line()),
            schemas.LINE_SCHEMA,
        ),
        table,
    )
    assert sorted(map(tuple, rejections)) == [
        (file_id, 1, 0, 1, 2, 0) for file_id in range(130)
    ]
    assert "refused 130 files" in caplog.text


def test_parse_wide_records_keeps_malformed_line(spark):
    lines = create_df(
        spark,
        make_file_lines(1, HEADER, csv_line(), "", 'a"b' + csv_line()),
        schemas.LINE_SCHEMA,
    )
    records = parse_wide_records(lines).select("line_no", "well_formed", "record_id")
    assert_same_rows(records, [(2, True, "1"), (4, False, None)])


def test_load_files_is_idempotent(lines, table, awkward_dir):
    load_files(lines, table)
    load_files(lines, table)
    assert_matches_sql(table.read(), awkward_dir, file_loads.BATCH_LOAD_PAYMENTS_SQL)


def test_load_good_lines_accounts_for_every_line_and_is_idempotent(
    spark, lines, table, tmp_path
):
    initial_count = table.read().count()
    outcomes = load_good_lines(lines, table, str(tmp_path))
    snapshot = table.read()
    assert (
        snapshot.count()
        == initial_count + outcomes.filter("outcome = 'inserted'").count()
    )

    rerun_outcomes = load_good_lines(lines, table, str(tmp_path))
    assert rerun_outcomes.filter("outcome = 'inserted'").isEmpty()
    assert_same_rows(table.read(), snapshot)
    quarantined = (
        outcomes.filter("_id IS NULL").drop("_id").join(lines, list(schemas.LINE_ID))
    )
    assert_same_rows(KeyedTable(spark, str(tmp_path)).read(), quarantined)


def test_ledger_resumes_after_interruption_and_skips_processed_files(
    lines, table, awkward_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def run_load(max_file_id):
        ledger = LoadLedger(table, str(tmp_path))
        ledger.load_new(lines.filter(F.col("file_id") <= max_file_id))
        return ledger.read()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ValidatedBatch, "store", interrupt)
        run_load(8)
    assert sorted(entry.file_id for entry in run_load(2).collect()) == [1, 2]
    run_load(99)
    version = table.version()
    assert_matches_sql(run_load(99), awkward_dir, file_loads.LOAD_NEW_FILES_LEDGER_SQL)
    assert table.version() == version
    assert_matches_sql(table.read(), awkward_dir, file_loads.BATCH_LOAD_PAYMENTS_SQL)


def test_merge_records_is_idempotent(spark, table, awkward_dir):
    records = datasets.records(spark, awkward_dir)
    merge_records(records, table)
    merge_records(records.union(records).repartition(3), table)
    assert_matches_sql(
        table.read(), awkward_dir, record_loads.UPSERT_PAYMENT_RECORDS_SQL
    )


def test_invalid_amounts_are_quarantined_or_fail_conversion(spark, tmp_path):
    rows = [
        {"record_id": str(n), "total_amount_usdollars": text}
        for n, text in enumerate(["5", "$5", None])
    ]
    records = create_df(spark, rows, schemas.RECORD_SCHEMA)
    assert collect_rows(
        convert_records(records, f"{tmp_path}/bad").select("_id", "amount")
    ) == [("null_null_0", 5.0)]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/bad"), records.filter("record_id > '0'")
    )
    with pytest.raises(InvalidAmountError):
        convert_records(records)
    assert convert_records(records.filter("record_id = '0'")).count() == 1


def test_fail_fast_raises_on_first_rejected_message(spark, tmp_path):
    messages = create_df(
        spark,
        [message("a,b", 9), message(HEADER, 1), message(None, 5)],
        schemas.MESSAGE_SCHEMA,
    )
    with pytest.raises(RejectedMessageError, match="offset 5: empty"):
        quarantine_messages(messages, f"{tmp_path}/bad", fail_fast=True)


def test_invalid_records_are_written_with_violated_rules(spark, tmp_path):
    valid_record = {
        "record_id": "1",
        "teaching_hospital_id": "2",
        "total_amount_usdollars": "3",
        "date_of_payment": "01/31/2024",
        "program_year": "2024",
    }
    invalid_record = valid_record | {"record_id": "", "program_year": "2023"}
    audit_records(
        create_df(spark, [valid_record, invalid_record], schemas.RECORD_SCHEMA),
        f"{tmp_path}/bad",
    )
    quarantined = spark.read.parquet(f"{tmp_path}/bad")
    assert quarantined.columns == [*schemas.RECORD_COLUMNS, "broken_rules"]
    assert collect_rows(quarantined.select("broken_rules")) == [
        (["no_record_id", "wrong_year"],)
    ]

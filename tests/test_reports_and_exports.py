"""Tests for report and export output, and for parity between DataFrame and SQL lookups."""

import json
import logging
import math
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from remitflow.analytics import lookups
from remitflow.plans import documents, file_loads, reports
from remitflow.plans.rankings import SPECIALTY_TOTALS_SQL
from remitflow.sources import datasets
from remitflow.sources.exports import MonthlyPartitions
from remitflow.sources.payment_table import run_sql, run_sql_at_location
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import create_df, make_payment


def read_output_lines(output_dir):
    return [
        line
        for part in sorted(Path(output_dir).glob("part-*"))
        for line in part.read_text().split("\n")[:-1]
    ]


def to_json_number(value):
    return value if value is not None and math.isfinite(value) else None


@pytest.mark.parametrize(
    ("call", "text", "parameters"),
    [
        (lookups.with_key_prefix, lookups.KEY_PREFIX_SQL, {"prefix": "98485"}),
        (lookups.with_key_prefix, lookups.KEY_PREFIX_SQL, {"prefix": "1_"}),
        (lookups.with_key_pattern, lookups.KEY_PATTERN_SQL, {"pattern": "%_02/%"}),
        (lookups.with_key_pattern, lookups.KEY_PATTERN_SQL, {"pattern": "a\\_"}),
        (lookups.in_month, lookups.KEY_MONTH_SQL, {"month": "02"}),
        (lookups.of_payer, lookups.PAYER_EQUALS_SQL, {"payer": 'A "B" Dental, Inc'}),
        (lookups.payer_contains, lookups.PAYER_CONTAINS_SQL, {"text": "Dental"}),
    ],
    ids=range(7),
)
def test_dataframe_and_sql_lookups_return_same_rows(
    spark, awkward_dir, call, text, parameters
):
    table = datasets.copy_payments_table(spark, awkward_dir)
    table.upsert(create_df(spark, [make_payment(_id="a\\b"), make_payment(_id="a_")]))
    expected = collect_rows(call(table.read(), **parameters))
    assert expected and "a_" not in [row[0] for row in expected]
    assert_same_rows(run_sql(table.read(), text, **parameters), expected)
    assert_same_rows(
        run_sql_at_location(spark, table.location, text, **parameters), expected
    )


def test_query_report_writes_full_listings_and_registers_view(
    spark, awkward_dir, tmp_path
):
    counts = {
        row.section: row.cnt
        for row in reports.payment_query_report(
            spark, awkward_dir, str(tmp_path)
        ).collect()
    }
    written_counts = {
        folder.name: spark.read.parquet(str(folder)).count()
        for folder in tmp_path.iterdir()
    }
    assert len(written_counts) == 4 and written_counts.items() <= counts.items()
    assert_same_rows(
        spark.sql("SELECT * FROM payments"), datasets.payments(spark, awkward_dir)
    )


def test_load_report_writes_full_listings(spark, awkward_dir, tmp_path):
    counts = {
        row.section: row.cnt
        for row in file_loads.batch_load_report(
            spark, awkward_dir, str(tmp_path)
        ).collect()
    }
    assert {
        folder.name: spark.read.parquet(str(folder)).count()
        for folder in tmp_path.iterdir()
    } == {
        "loaded_over_1000": counts["loaded_over_1000"],
        "stored_physician": counts["stored_physician"],
        "stored_keys": counts["stored_all"],
    }


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_exports_top_specialties_as_json(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    ranking_df = reports.top_ten_specialty_json(spark, data_dir, str(tmp_path))
    expected_sql = f"SELECT rank, physician_specialty, total FROM ({SPECIALTY_TOTALS_SQL}) WHERE rank <= 10"
    assert_matches_sql(ranking_df.drop("doc_json"), data_dir, expected_sql)
    rows = ranking_df.orderBy("rank").collect()
    for row in rows:
        expected_fields = [
            ("physician_specialty", row.physician_specialty),
            ("total", to_json_number(row.total)),
        ]
        assert list(json.loads(row.doc_json).items()) == expected_fields
    assert read_output_lines(tmp_path / "specialties") == [row.doc_json for row in rows]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_search_report_writes_documents_and_logs_match_counts(
    spark, request, folder, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "remitflow")
    data_dir = request.getfixturevalue(folder)
    matches_df = reports.document_search_report(spark, data_dir, str(tmp_path))
    expected_sql = """
        SELECT search_name, _id, nature_of_payment, amount, count(*) OVER (PARTITION BY search_name) AS matches
        FROM (
            SELECT 'large' AS search_name, * FROM payments WHERE amount >= 10000
            UNION ALL SELECT 'february', * FROM payments WHERE contains(_id, '_02/')
        )"""
    assert_matches_sql(matches_df.drop("doc_json"), data_dir, expected_sql)
    rows = matches_df.collect()
    for row in rows:
        expected_fields = {
            "_id": row._id,
            "nature_of_payment": row.nature_of_payment,
            "amount": to_json_number(row.amount),
        }
        assert list(json.loads(row.doc_json).items()) == [
            item for item in expected_fields.items() if item[1] is not None
        ]
    for name in ("large", "february"):
        matched_documents = sorted(
            row.doc_json for row in rows if row.search_name == name
        )
        assert sorted(read_output_lines(tmp_path / name)) == matched_documents
        assert any(
            line.startswith(f"search {name}: {len(matched_documents)} matches in ")
            for line in caplog.messages
        )


def test_json_export_omits_nulls_and_fails_if_output_exists(
    spark, awkward_dir, tmp_path
):
    documents.export_documents_json(spark, awkward_dir, f"{tmp_path}/out")
    exported_documents = [
        json.loads(line) for line in read_output_lines(tmp_path / "out")
    ]
    assert len(exported_documents) == datasets.payments(spark, awkward_dir).count()
    assert not any(None in document.values() for document in exported_documents)
    with pytest.raises(AnalysisException, match="already exists"):
        documents.export_documents_json(spark, awkward_dir, f"{tmp_path}/out")


@pytest.fixture
def months(spark, tmp_path):
    partitions = MonthlyPartitions(spark, str(tmp_path))
    partitions.write(
        create_df(
            spark,
            [
                make_payment(date_payment=day)
                for day in ("01/31/2024", "02/01/2024", "02/02/2024", None)
            ],
        )
    )
    return partitions


def sizes(partitions, *selected_months):
    return dict(
        collect_rows(partitions.read(*selected_months).groupBy("pay_month").count())
    )


def test_replace_month_preserves_other_partitions(spark, months):
    january_files = months.read("2024-01").inputFiles()
    months.replace_month(
        create_df(
            spark,
            [make_payment(date_payment=day) for day in ("01/05/2024", "02/09/2024")],
        ),
        "2024-02",
    )
    assert sizes(months) == {"2024-01": 1, "2024-02": 1, "undated": 1}
    assert months.read("2024-01").inputFiles() == january_files
    months.replace_month(create_df(spark, []), "2024-02")
    assert sizes(months, "2024-02", "undated") == {"undated": 1}


def test_uncommitted_partition_write_is_not_visible(spark, months, monkeypatch):
    replacement_df = create_df(spark, [make_payment(date_payment="02/09/2024")])
    with monkeypatch.context() as patch:
        patch.setattr(MonthlyPartitions, "_finish", lambda *_: None)
        months.write(replacement_df)
    assert sizes(months, "2024-02") == {"2024-02": 2}
    months.write(replacement_df)
    assert sizes(months, "2024-02") == {"2024-02": 1}

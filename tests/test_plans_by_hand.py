"""One small boundary-condition test per plan, with manually computed expected results."""

import json
from datetime import date, datetime

import pytest

from remitflow.plans.catalog import discover_plans
from tests.compare import assert_same_rows, collect_rows
from tests.samples import csv_line, message, make_payment, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a plan on the given tables."""
    return lambda plan, **tables: discover_plans()[plan](
        spark, write_tables(tmp_path, **tables)
    )


def payments(columns, *rows):
    return [
        make_payment(n, **dict(zip(columns.split(), row))) for n, row in enumerate(rows)
    ]


def records(columns, *rows):
    """Build payment records, using the first value of each row as the amount."""
    return [
        dict(zip(["total_amount_usdollars", *columns.split()], row)) for row in rows
    ]


def test_specialty_rollup_keeps_empty_levels_and_counts_empty_specialty_only_at_root(
    run,
):
    rows = payments(
        "physician_specialty physician_id amount",
        ("A||C", "1", 1),
        ("A", "", 2),
        ("", "1", None),
    )
    expected = [
        (0, "", 3, 3.0, 1),
        (1, "A", 2, 3.0, 1),
        (2, "A|", 1, 1.0, 1),
        (3, "A||C", 1, 1.0, 1),
    ]
    assert_same_rows(run("specialty_hierarchy_totals", payments=rows), expected)


def test_amount_bands_are_upper_inclusive_at_1000_and_2000_and_lower_inclusive_at_10000(
    run,
):
    rows = payments("amount", *zip([None, -1, 1000, 1000.5, 2000, 9999.5, 10_000]))
    assert collect_rows(run("nature_amount_bands", payments=rows)) == [
        ("Meal", 1, 2, 2, 1, 1, 23_999.0)
    ]


def test_invalid_and_unpadded_dates_have_null_month(run):
    rows = payments(
        "date_payment amount", ("02/29/2024", None), ("02/29/2023", 2), ("2/1/2024", -3)
    )
    expected = [("2024-02", "Meal", 1, None, None), (None, "Meal", 2, -1.0, 2.0)]
    assert_same_rows(run("monthly_nature_totals", payments=rows), expected)


def test_blank_state_group_is_distinct_from_subtotal(run):
    columns = "recipient_state program_year physician_profile_id"
    rows = records(
        columns,
        ("1", " ca ", "2023", "7"),
        ("2", "CA", "2023", "7"),
        ("4", " ", "2023", ""),
        ("N/A", "NY"),
    )
    expected = [
        *(
            ("state_year", "CA", "2023", 2, 3.0, 1),
            ("state_year", None, "2023", 1, 4.0, 0),
        ),
        *(("state", "CA", None, 2, 3.0, 1), ("state", None, None, 1, 4.0, 0)),
        *(("year", None, "2023", 3, 7.0, 1), ("all", None, None, 3, 7.0, 1)),
    ]
    assert_same_rows(run("state_year_totals", payment_records=rows), expected)


def test_hospital_name_and_top_nature_ignore_nulls_and_break_ties_by_min_value(run):
    columns = "teaching_hospital_id teaching_hospital_name nature_of_payment payer_id"
    rows = records(
        columns,
        ("1.004", "5", "b", "y", ""),
        ("1", "5", "B", "x", "3"),
        ("9", "5"),
        ("9", "5"),
        ("1", ""),
    )
    assert_same_rows(
        run("teaching_hospital_totals", payment_records=rows),
        [("5", "B", 4, 20.004, 2, "x")],
    )


def test_top_payer_requires_name_and_amount(run):
    rows = payments(
        "payer amount date_payment",
        ("", 9, "12/31/2022"),
        ("A", None, "01/01/2023"),
        ("B", -1, "1/1/20"),
    )
    expected = [("7", 3, 8.0, 2, date(2022, 12, 31), date(2023, 1, 1), "B", -1.0)]
    assert collect_rows(run("physician_summary", payments=rows)) == expected


def test_retention_counts_physician_as_gained_after_inactive_year(run):
    active_years = [("1", 2020), ("1", 2022), ("2", 2022), ("2", 2023), ("3", 2023)]
    rows = payments(
        "physician_id date_payment",
        *((physician, f"01/01/{year}") for physician, year in active_years),
    )
    expected = [(2020, 1, 0, 1, 0), (2022, 2, 0, 2, 0), (2023, 2, 1, 1, 1)]
    assert_same_rows(
        run("payer_physician_retention", payments=rows).drop("payer"), expected
    )


def test_concentration_counts_only_finite_positive_amounts(run):
    rows = payments(
        "payer amount", ("A", 1), ("B", 3), ("B", -3), ("C", 0), ("D", float("inf"))
    )
    assert collect_rows(run("specialty_payer_concentration", payments=rows)) == [
        ("Doctors|Heart", 4.0, 2, "B", 0.75, 0.625)
    ]


def test_payer_name_variants_ignore_case_and_punctuation_but_not_accents(run):
    rows = payments("payer amount", ("a-b", 1), ("A B", 2), ("Á B", None), ("...", 4))
    expected = [
        ("a-b", 1, "A B", 2, 3.0),
        ("A B", 1, "A B", 2, 3.0),
        ("Á B", 1, "Á B", 1, None),
    ]
    assert_same_rows(run("payer_name_variants", payments=rows), expected)


def test_key_audit_reports_all_three_violations_and_allows_null_physician(run):
    rows = [
        make_payment(physician_id=None),
        make_payment(_id="7x02/30/2023_null", date_payment="02/30/2023"),
    ]
    violations_df = run("key_integrity_audit", payments=rows).select(
        "physician_id", "problem"
    )
    assert_same_rows(
        violations_df, [("7", "key_mismatch"), ("7", "no_record_id"), ("7", "bad_date")]
    )


def test_record_id_conflicts_compare_as_strings_and_ignore_missing_ids(run):
    keys = ["a_01", "1", "a_null", "b_null", "a_", "b_"]
    rows = payments(
        "_id amount", ("a_1", 2), ("b_c_1", None), *((key, 1) for key in keys)
    )
    expected = [("a_1", "1", 2.0, 2, 2.0), ("b_c_1", "1", None, 2, 2.0)]
    assert_same_rows(run("rekeyed_record_conflicts", payments=rows), expected)


def test_column_profile_counts_whitespace_as_populated_and_length_in_code_points(run):
    profile_df = run(
        "record_column_profile",
        payment_records=[{"payer": name} for name in (None, "", " ", "𝒜𝒜")],
    )
    expected = [("payer", 2, 2, 2, 2, " ", 1), ("submitter", 4, 0, 0, None, None, 0)]
    assert_same_rows(
        profile_df.filter("column_name IN ('payer', 'submitter')"), expected
    )


def test_latest_version_is_selected_by_valid_date_then_numeric_amount(run):
    versions = [
        ("9", "1", "01/15/2025"),
        ("10", "1", "01/15/2025"),
        ("99", "1", "06/30/2024"),
        ("99", "1", "1/1/2026"),
    ]
    rows = records(
        "record_id payment_publication_date", *versions, ("N/A", "1", "01/01/2026")
    )
    expected = [("1", "null_null_1", None, 10.0, None, date(2025, 1, 15), 4)]
    assert collect_rows(run("latest_record_versions", payment_records=rows)) == expected


def test_change_feed_distinguishes_stored_null_from_streamed_empty_string_and_zero(run):
    stored_payments = [make_payment(1), make_payment(2, payer=None, amount=None)]
    lines = [
        csv_line(record_id="1"),
        csv_line("", record_id="2", payer=None),
        csv_line("3", record_id="3"),
    ]
    changes_df = run(
        "upsert_change_feed",
        payments=stored_payments,
        payment_messages=map(message, lines, range(3)),
    )
    expected = [
        ("unchanged", "", 10.5, 10.5),
        ("update", "amount,payer", None, 0.0),
        ("insert", None, None, 3.0),
    ]
    assert_same_rows(changes_df.drop("_id"), expected)


def test_zeroed_amount_audit_excludes_literal_zero(run):
    lines = map(csv_line, ["0", "", '" "', '"2.5"', '"4"', "nan"])
    audit_df = run(
        "zeroed_amount_audit", payment_messages=map(message, lines, range(6))
    )
    assert_same_rows(
        audit_df.drop("payer"),
        [("empty", 2, None), ("quoted", 2, 6.5), ("text", 1, None)],
    )


def test_physician_ranking_breaks_ties_lexicographically_by_id(run):
    rows = payments(
        "physician_id amount",
        ("9", 1.004),
        *((str(n), 1) for n in range(10, 15)),
        ("", 5),
        ("1", None),
    )
    ranking_df = run("top_physicians_per_specialty", payments=rows).select(
        "rank", "physician_id"
    )
    assert_same_rows(ranking_df, enumerate(["10", "11", "12", "13", "14"], 1))


def test_document_lookup_status_absent_takes_precedence_over_unreadable(run):
    stored_payments = [make_payment(_id=key, payer=None) for key in "bcd"]
    payloads = [
        "{",
        "{",
        json.dumps(stored_payments[1]),
        json.dumps(stored_payments[2] | {"payer": ""}),
    ]
    documents = [
        {"_id": key, "doc_json": payload} for key, payload in zip("abcd", payloads)
    ]
    status_df = run(
        "lookup_documents_by_key", payments=stored_payments, payment_documents=documents
    ).select("_id", "status")
    assert_same_rows(
        status_df, zip("abcd", ["absent", "unreadable", "same", "different"])
    )


def test_window_start_is_inclusive_and_end_is_exclusive(run):
    messages = [
        message("junk", 0, 60),
        message(csv_line("N/A"), 1, 74.99),
        message(csv_line("2"), 2, 75),
    ]
    metrics_by_start = {
        15: (2, 1, 1, 0.0),
        30: (3, 1, 1, 2.0),
        45: (3, 1, 1, 2.0),
        60: (3, 1, 1, 2.0),
        75: (1, 0, 0, 2.0),
    }
    expected = [
        ("payments", datetime(2025, 3, 3, *divmod(start, 60)), *row)
        for start, row in metrics_by_start.items()
    ]
    assert_same_rows(run("stream_window_health", payment_messages=messages), expected)


def test_correction_lookback_is_exactly_48_hours(run):
    originals = [
        message(csv_line("1"), offset, minutes)
        for offset, minutes in enumerate([-0.001, 0, 2880, 2880.001])
    ]
    lines = [
        csv_line("2", physician_id="8"),
        csv_line("3", record_id="01"),
        csv_line(record_id="x"),
    ]
    corrections = [
        message(line, offset, 2880, "corrections") for offset, line in enumerate(lines)
    ]
    expected = [(0, 0, 0, 1, "1", 2.0, 1.0, True), (0, 0, 0, 2, "1", 2.0, 1.0, True)]
    expected += [(0, 1, None, None, "01", 3.0, None, None)]
    assert_same_rows(
        run("stream_correction_matches", payment_messages=originals + corrections),
        expected,
    )


def test_records_carry_forward_until_restated_and_duplicates_are_not_restatements(run):
    first_date = "01/01/2024"
    second_date = "01/01/2025"
    versions = [
        ("1", "a", "P", first_date),
        ("2", "b", "P", first_date),
        ("4", "c", "P", first_date),
    ]
    versions += [("1.0", "a", "P", second_date), ("2", "b", "Q", second_date)]
    rows = records("record_id payer_id payment_publication_date", *versions)
    expected = [
        (date(2024, 1, 1), "P", 3, 7.0, 3, 0),
        (date(2025, 1, 1), "P", 2, 5.0, 0, 0),
    ]
    expected += [(date(2025, 1, 1), "Q", 1, 2.0, 0, 1)]
    assert_same_rows(
        run("publication_restatements", payment_records=rows).drop("program_year"),
        expected,
    )


def test_physician_directory_takes_all_fields_from_same_record(run):
    columns = "physician_profile_id payment_publication_date physician_last_name recipient_city"
    rows = records(
        columns,
        ("N/A", "8", "01/01/2025", "A", None),
        ("1", "8", "12/31/2024", "Z", "Town"),
    )
    expected = [
        ("7", None, None, None, None, False, 1, 10.5),
        ("8", None, "A", None, None, True, 0, None),
    ]
    assert_same_rows(
        run("physician_directory", payment_records=rows, payments=[make_payment()]),
        expected,
    )

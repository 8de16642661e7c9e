"""Boundary tests for the analytics rules, with hand-computed expected results."""

from datetime import date

from remitflow import schemas
from remitflow.analytics import (
    breakdowns,
    payer_names,
    payers,
    payment_quality,
    physicians,
    rankings,
)
from remitflow.analytics.sections import ReportSection, compute_section_metrics
from tests.compare import assert_same_rows, collect_rows
from tests.samples import create_df, make_payment


def create_dated_payments_df(spark, amounts_by_date):
    return create_df(
        spark,
        [
            make_payment(date_payment=day, amount=amount)
            for day, amount in amounts_by_date.items()
        ],
    )


def test_amounts_are_rounded_before_summing(spark):
    payments_df = create_df(
        spark,
        [
            make_payment(n, amount=amount)
            for n, amount in enumerate([0.5, 2.5, 2.5, 3.5, None])
        ],
    )
    assert collect_rows(rankings.top_natures_by_total(payments_df, rounded=True)) == [
        (1, "Meal", 8.0)
    ]
    assert collect_rows(rankings.top_natures_by_total(payments_df)) == [
        (1, "Meal", 9.0)
    ]


def test_totals_tied_at_cent_precision_sort_by_label_nulls_last(spark):
    amounts = {None: 1.004, "b": 1.003, "": 1.001, "a": None}
    payments_df = create_df(
        spark,
        [
            make_payment(nature_of_payment=nature, amount=amount)
            for nature, amount in amounts.items()
        ],
    )
    assert_same_rows(
        rankings.top_natures_by_total(payments_df).drop("total"),
        enumerate(["", "b", None, "a"], 1),
    )


def test_section_without_matches_emits_a_row_only_when_ungrouped(spark):
    sections = (
        ReportSection("none", where=False),
        ReportSection("ranking", where=False, by="payer"),
        ReportSection("all", hide="total"),
    )
    report_df = compute_section_metrics(create_df(spark, [make_payment()]), *sections)
    assert_same_rows(report_df, [("none", 1, None, 0, None), ("all", 1, None, 1, None)])


def test_duplicate_detection_ignores_specialty_and_distinguishes_null_from_empty_nature(
    spark,
):
    duplicates = [
        make_payment(1, physician_specialty=None),
        make_payment(2, physician_specialty=""),
    ]
    non_duplicates = [
        make_payment(3, nature_of_payment=None),
        make_payment(4, nature_of_payment=""),
    ]
    result_df = payment_quality.find_suspected_duplicates(
        create_df(spark, duplicates + non_duplicates)
    )
    assert collect_rows(result_df.select("copies", "last_id", "excess_amount")) == [
        (2, "7_03/04/2023_2", 10.5)
    ]


def test_threshold_crossing_is_kept_after_refund_and_running_total_resets_yearly(spark):
    amounts = {
        "01/05/2023": 9000.0,
        "02/05/2023": 1000.0,
        "03/05/2023": -2000.0,
        "01/01/2024": 9999.99,
    }
    crossings_df = physicians.find_threshold_crossings(
        create_dated_payments_df(spark, amounts)
    )
    assert collect_rows(crossings_df) == [
        ("7", 2023, date(2023, 2, 5), 10_000.0, 2, 8000.0)
    ]


def test_new_session_starts_only_when_gap_exceeds_180_days(spark):
    sessions_df = physicians.sessionize_payments(
        create_dated_payments_df(
            spark, {"01/01/2023": 1.0, "06/30/2023": 2.0, "12/28/2023": None}
        )
    )
    expected = [
        (date(2023, 1, 1), date(2023, 6, 30), 2, 3.0),
        (date(2023, 12, 28), date(2023, 12, 28), 1, None),
    ]
    assert_same_rows(sessions_df.drop("physician_id", "payer"), expected)


def test_monthly_trend_uses_calendar_months_instead_of_row_offsets(spark):
    trend_df = payers.compute_monthly_trend(
        create_dated_payments_df(
            spark, {"03/31/2023": 1.0, "04/01/2023": 2.0, "03/01/2024": 4.0}
        )
    )
    assert collect_rows(trend_df.filter("pay_month = '2024-03'").drop("payer")) == [
        ("2024-03", 1, 4.0, None, 1.0, 6.0)
    ]


def test_product_names_are_deduplicated_within_a_record(spark):
    record = {
        "total_amount_usdollars": "9",
        "product_name_1": "Pill",
        "product_name_3": " PILL",
        "product_name_5": "x",
    }
    spend_df = breakdowns.products(
        create_df(
            spark, [record, {"total_amount_usdollars": "1"}], schemas.RECORD_SCHEMA
        )
    )
    assert_same_rows(
        spend_df.drop("payer_id"),
        [("pill", 1, 9.0, 4.5), ("x", 1, 9.0, 4.5), (None, 1, 1.0, 1.0)],
    )


def test_missing_payer_id_does_not_link_companies(spark):
    rows = [("A", None, "1"), ("B", "C", "1"), ("D", None, ""), ("E", "", "")]
    records_df = create_df(
        spark,
        [dict(zip(("payer", "submitter", "payer_id"), row)) for row in rows],
        schemas.RECORD_SCHEMA,
    )
    expected = [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
        ("E", "E", 1),
    ]
    assert_same_rows(payer_names.group_related_companies(records_df), expected)

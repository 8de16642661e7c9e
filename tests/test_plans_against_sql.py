"""Check that every plan with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from remitflow.plans.catalog import discover_plans, get_plan_sql
from tests.compare import assert_matches_sql, run_sql

PLANS = discover_plans()
WITH_SQL = sorted(name for name, plan in PLANS.items() if get_plan_sql(plan))


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single small plan leaves most cores idle."""

    def assert_plan_matches_sql(data_dir, name):
        assert_matches_sql(
            PLANS[name](spark, data_dir), data_dir, get_plan_sql(PLANS[name])
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["folder"], case["name"]): pool.submit(
            assert_plan_matches_sql,
            request.getfixturevalue(case["folder"]),
            case["name"],
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_plan_matches_reference_sql(comparisons, folder, name):
    comparisons[folder, name].result()


@pytest.mark.parametrize(
    "name",
    ["parse_message_lines", "quarantine_bad_messages", "batch_stream_differences"],
)
def test_parsers_match_reference_sql_on_large_tables(spark, large_dir, name):
    assert_matches_sql(
        PLANS[name](spark, large_dir), large_dir, get_plan_sql(PLANS[name])
    )


def test_every_reference_query_returns_rows_on_edge_case_tables(awkward_dir):
    assert [
        name
        for name in WITH_SQL
        if not run_sql(awkward_dir, get_plan_sql(PLANS[name]))[1]
    ] == []


@pytest.mark.parametrize(
    "name", sorted(PLANS.keys() - {*WITH_SQL, "payer_index_benefit"})
)
def test_plan_without_sql_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).collect() == []

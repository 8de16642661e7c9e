"""Check that estimates stay within their error bounds and that sampling is unbiased and reproducible."""

import bisect
import math
from collections import Counter, defaultdict
from statistics import mean

import pytest

from remitflow.analytics.estimates import QUANTILES, draw_stratified_sample
from remitflow.plans import estimates
from remitflow.sources import datasets
from tests.brute_force import day
from tests.compare import assert_same_rows, collect_rows
from tests.samples import read_table


@pytest.fixture(scope="module", params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def payments(data_dir):
    return read_table(data_dir, "payments")


def group_by_column(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def assert_close_counts(estimated, exact):
    assert estimated.keys() == exact.keys()
    for group, count in exact.items():
        assert abs(estimated[group] - count) <= max(0.05 * count, 2), group


def test_physicians_per_payer(spark, data_dir, payments):
    rows = collect_rows(estimates.approx_physicians_per_payer(spark, data_dir))
    groups = group_by_column(payments, "payer")
    assert {payer: cnt for payer, cnt, _ in rows} == {
        payer: len(group) for payer, group in groups.items()
    }
    exact = {
        payer: len({row["physician_id"] for row in group} - {None, ""})
        for payer, group in groups.items()
    }
    assert_close_counts(
        {payer: physician_count for payer, _, physician_count in rows}, exact
    )


def test_trailing_reach(spark, data_dir, payments):
    ids_by_group = defaultdict(list)
    for row in payments:
        if (
            row["physician_id"]
            and row["physician_specialty"]
            and (date := day(row["date_payment"]))
        ):
            ids_by_group[
                row["physician_specialty"], date.year * 12 + date.month
            ].append(row["physician_id"])
    rows = {
        (specialty, int(month[:4]) * 12 + int(month[5:])): metrics
        for specialty, month, *metrics in collect_rows(
            estimates.approx_trailing_reach(spark, data_dir)
        )
    }
    assert {group: cnt for group, (cnt, _) in rows.items()} == {
        group: len(ids) for group, ids in ids_by_group.items()
    }
    exact = {
        (specialty, month): len(
            {
                physician_id
                for lag in range(12)
                for physician_id in ids_by_group.get((specialty, month - lag), [])
            }
        )
        for specialty, month in ids_by_group
    }
    assert_close_counts(
        {group: physician_count for group, (_, physician_count) in rows.items()}, exact
    )


def test_amount_quantiles(spark, data_dir, payments):
    finite_rows = [
        row
        for row in payments
        if row["amount"] is not None and math.isfinite(row["amount"])
    ]
    groups = group_by_column(finite_rows, "nature_of_payment")
    rows = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert {row.nature_of_payment: row.cnt for row in rows} == {
        nature: len(group) for nature, group in groups.items()
    }
    for row in rows:
        amounts = sorted(payment["amount"] for payment in groups[row.nature_of_payment])
        for name, q in QUANTILES.items():
            min_rank = bisect.bisect_left(amounts, row[name]) + 1
            max_rank = bisect.bisect_right(amounts, row[name])
            tolerance = 0.001 * row.cnt + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * row.cnt <= max_rank + tolerance
            )


def test_sample_is_unbiased_and_weights_sum_to_stratum_size(spark, data_dir, payments):
    def by_key(row):
        return row["_id"]

    def by_amount(row):
        return row["amount"] is not None, row["amount"] or 0, row["_id"]

    samples = group_by_column(
        estimates.audit_sample_by_nature(spark, data_dir).collect(), "nature_of_payment"
    )
    for nature, group in group_by_column(payments, "nature_of_payment").items():
        ids = Counter(row._id for row in samples[nature])
        assert len(ids) == ids.total() == min(len(group), 100)
        assert sum(row.weight for row in samples[nature]) == pytest.approx(len(group))
        if len(group) > 100:
            for sort_key in (by_key, by_amount):
                ranks = [
                    n
                    for n, row in enumerate(sorted(group, key=sort_key), 1)
                    if row["_id"] in ids
                ]
                assert 0.35 < mean(ranks) / len(group) < 0.65


def test_sample_depends_on_seed_but_not_partitioning(spark, small_dir):
    payments = datasets.payments(spark, small_dir)
    assert_same_rows(
        draw_stratified_sample(payments, seed=1),
        draw_stratified_sample(payments.repartition(5), seed=1),
    )
    assert set(collect_rows(draw_stratified_sample(payments, seed=1))) != set(
        collect_rows(draw_stratified_sample(payments, seed=2))
    )

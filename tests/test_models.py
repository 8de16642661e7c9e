"""Check that models beat their baselines on held-out data, avoid target leakage and handle edge cases."""

import itertools
import math
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from remitflow import schemas
from remitflow.models.amount import expected_amounts
from remitflow.models.disputes import predict_dispute_risk
from remitflow.models.features import paid_before
from remitflow.models.nature import predict_natures
from remitflow.models.next_payer import next_payers
from remitflow.models.segments import segment_physicians
from remitflow.models.specialty import impute_fields
from remitflow.models.unusual import score_physician_anomalies
from remitflow.plans import predictions
from remitflow.sources import datasets
from tests.brute_force import day
from tests.compare import assert_same_rows, collect_rows
from tests.samples import create_df, make_payment, read_table

FUTURE_DATE = "05/05/2024"


def is_history(row):
    return (date := day(row["date_payment"])) is not None and date.year < 2024


def is_positive(row):
    return 0 < (row["amount"] or 0) < math.inf


def overwrite_future_values(payments, column, value):
    """Set ``column`` to ``value`` for all payments except those dated before 2024."""
    return payments.withColumn(
        column, F.when(paid_before(2024), F.col(column)).otherwise(value)
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_nature_classifier(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    payments = read_table(data_dir, "payments")
    rows = predictions.nature_classifier(spark, data_dir).collect()
    history = filter(is_history, payments)
    training = {
        row["_id"]: row["nature_of_payment"]
        for row in history
        if row["nature_of_payment"]
    }
    assert sorted(row._id for row in rows) == sorted(
        row["_id"] for row in payments if row["_id"] not in training
    )
    assert {row.predicted_nature for row in rows} <= set(training.values())
    if folder == "small_dir":
        majority_class = Counter(training.values()).most_common(1)[0][0]
        labelled = [row for row in rows if row.nature_of_payment]
        baseline = mean(row.nature_of_payment == majority_class for row in labelled)
        assert (
            mean(row.nature_of_payment == row.predicted_nature for row in labelled)
            > baseline + 0.15
        )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_expected_amounts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    payments = read_table(data_dir, "payments")
    rows = predictions.expected_amount_model(spark, data_dir).collect()
    training = {
        row["_id"]: math.log(row["amount"])
        for row in payments
        if is_positive(row) and is_history(row)
    }
    assert sorted(row._id for row in rows) == sorted(
        row["_id"] for row in payments if row["_id"] not in training
    )
    assert all(0 < row.expected_amount < math.inf for row in rows)
    if folder == "small_dir":
        mean_log_amount = mean(training.values())
        labelled = list(filter(is_positive, rows))
        baseline = mean(
            (math.log(row.amount) - mean_log_amount) ** 2 for row in labelled
        )
        assert (
            mean(math.log(row.amount / row.expected_amount) ** 2 for row in labelled)
            < 0.2 * baseline
        )


@pytest.mark.parametrize(
    ("model", "column", "value"),
    [
        (predict_natures, "nature_of_payment", "Fee"),
        (expected_amounts, "amount", 1.0),
        (next_payers, "payer", "..."),
    ],
)
def test_future_labels_do_not_leak_into_predictions(
    spark, awkward_dir, model, column, value
):
    def predict(payments):
        return model(payments).drop("nature_of_payment", "amount")

    payments = datasets.payments(spark, awkward_dir)
    assert_same_rows(
        predict(payments), predict(overwrite_future_values(payments, column, value))
    )


@pytest.mark.parametrize(
    ("model", "learnt"), [(predict_natures, "Meal"), (expected_amounts, 10.5)]
)
def test_model_predicts_null_without_history_and_fits_single_row(spark, model, learnt):
    holdout_row = make_payment(
        2,
        date_payment=FUTURE_DATE,
        payer=None,
        amount=None,
        nature_of_payment="Other",
        physician_id=None,
    )
    assert model(create_df(spark, [holdout_row])).first()[-1] is None
    assert model(create_df(spark, [holdout_row, make_payment()])).first()[
        -1
    ] == pytest.approx(learnt)


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_segments_are_compact_converged_and_ordered(spark, request, folder):
    rows = predictions.physician_segments(
        spark, request.getfixturevalue(folder)
    ).collect()
    points = np.log1p([[row.cnt, row.total, row.payers] for row in rows])
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == n].mean(axis=0) for n in range(5)])
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == segments).mean() > 0.98
    assert ((points - centroids[segments]) ** 2).sum() < 0.2 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])


def test_fewer_physicians_than_segments(spark):
    rows = [
        make_payment(physician_id="1"),
        make_payment(physician_id="2"),
        make_payment(physician_id="3", amount=1e6),
    ]
    segments = segment_physicians(
        create_df(
            spark, [*rows, make_payment(physician_id=""), make_payment(amount=math.nan)]
        )
    )
    assert dict(collect_rows(segments.select("physician_id", "segment"))) == {
        "1": 0,
        "2": 0,
        "3": 1,
    }


def test_field_imputation_beats_majority_class_baseline(spark, small_dir):
    rows = predictions.specialty_field_imputation(spark, small_dir).collect()
    field_counts = Counter(row.known_field for row in rows if row.known_field)
    assert {row.predicted_field for row in rows} <= set(field_counts)
    assert sum(row.known_field == row.predicted_field for row in rows) > 3 * max(
        field_counts.values()
    )


def test_known_field_is_most_frequent_per_physician(spark, awkward_dir):
    fields = defaultdict(Counter)
    for row in read_table(awkward_dir, "payments"):
        if row["physician_id"]:
            fields[row["physician_id"]].update(
                filter(None, (row["physician_specialty"] or "").split("|")[1:2])
            )
    expected = [
        (physician, max(sorted(counts), key=counts.get, default=None))
        for physician, counts in fields.items()
    ]
    assert_same_rows(
        predictions.specialty_field_imputation(spark, awkward_dir).drop(
            "predicted_field"
        ),
        expected,
    )


def test_field_imputation_excludes_physicians_own_label(spark):
    def predict(*rows):
        return dict(
            collect_rows(impute_fields(create_df(spark, rows)).drop("known_field"))
        )

    heart_row = make_payment(
        physician_id="1", physician_specialty="Doctors|Heart", payer="A"
    )
    skin_row = make_payment(
        physician_id="2", physician_specialty="Doctors|Skin", payer="B"
    )
    unlabelled_row = make_payment(
        physician_id="3", physician_specialty=None, payer=None
    )
    assert predict(heart_row, unlabelled_row) == {"1": None, "3": "Heart"}
    assert predict(heart_row, skin_row) == {"1": "Skin", "2": "Heart"}


def test_disputed_records_get_higher_risk_scores(spark, large_dir):
    scored = (
        predictions.dispute_risk_model(spark, large_dir)
        .dropna(subset="disputed")
        .toPandas()
    )
    disputed = scored.disputed.astype(bool)
    roc_auc = (scored.risk.rank()[disputed].mean() - (disputed.sum() + 1) / 2) / (
        ~disputed
    ).sum()
    assert roc_auc > 0.72
    assert scored.risk.mean() == pytest.approx(disputed.mean(), rel=0.2)


def test_record_id_and_label_do_not_leak_into_risk_scores(spark, awkward_dir):
    records = datasets.records(spark, awkward_dir)
    status = F.when(F.col("program_year") == "2024", "Yes").otherwise(
        F.col("dispute_status_for_publication")
    )
    modified_records = records.withColumns(
        {"record_id": F.lit("0"), "dispute_status_for_publication": status}
    )
    risks = collect_rows(predict_dispute_risk(records).select("risk"))
    assert len(risks) == records.where("program_year = '2024'").count()
    assert all(0 < risk < 1 for (risk,) in risks)
    assert_same_rows(predict_dispute_risk(modified_records).select("risk"), risks)


def test_dispute_risk_in_session_with_observed_metrics(spark, awkward_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    assert predict_dispute_risk(datasets.records(session, awkward_dir)).collect()


@pytest.mark.parametrize(
    ("statuses", "risk"), [([], 1 / 2), (["No", "No"], 1 / 4), (["Yes"], 2 / 3)]
)
def test_dispute_risk_with_fewer_than_two_training_classes(spark, statuses, risk):
    rows = [
        {"program_year": "2023", "dispute_status_for_publication": status}
        for status in statuses
    ]
    records = create_df(spark, [*rows, {"program_year": "2024"}], schemas.RECORD_SCHEMA)
    assert collect_rows(predict_dispute_risk(records)) == [(None, None, risk)]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_next_payers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    past_payers = defaultdict(set)
    future_payers = defaultdict(set)
    recommendations = {}
    for row in read_table(data_dir, "payments"):
        if row["physician_id"] and row["payer"] and day(row["date_payment"]):
            (past_payers if is_history(row) else future_payers)[
                row["physician_id"]
            ].add(row["payer"])
    for physician, rank, payer in collect_rows(
        predictions.next_payer_prediction(spark, data_dir)
    ):
        recommendations.setdefault(physician, {})[rank] = payer
    popularity = Counter(itertools.chain.from_iterable(past_payers.values()))
    popular_payers = sorted(popularity, key=lambda payer: (-popularity[payer], payer))

    assert recommendations.keys() <= past_payers.keys()
    hits = baseline_hits = 0
    for physician, known_payers in past_payers.items():
        ranking = recommendations.get(physician, {})
        baseline = [payer for payer in popular_payers if payer not in known_payers][:5]
        assert sorted(ranking) == list(range(1, len(baseline) + 1))
        assert len(set(ranking.values()) & popularity.keys() - known_payers) == len(
            ranking
        )
        hits += not future_payers[physician].isdisjoint(ranking.values())
        baseline_hits += not future_payers[physician].isdisjoint(baseline)
    assert hits > 1.5 * baseline_hits or folder == "awkward_dir"


def test_recommends_remaining_payers_when_thousands_are_known(spark):
    shared_payer_rows = [
        make_payment(physician_id=physician, payer=f"known {n}")
        for physician in "12"
        for n in range(5000)
    ]
    payments = create_df(
        spark,
        [
            *shared_payer_rows,
            *(make_payment(physician_id="2", payer=f"new {n}") for n in range(3)),
        ],
    )
    recommendations = collect_rows(next_payers(payments))
    assert sorted((physician, rank) for physician, rank, _ in recommendations) == [
        ("1", 1),
        ("1", 2),
        ("1", 3),
    ]
    assert {payer for *_, payer in recommendations} == {"new 0", "new 1", "new 2"}


def test_injected_anomalies_get_highest_scores(spark):
    rng = np.random.default_rng(12)

    def make_physician_rows(physician_id, **overrides):
        defaults = (
            {"payer": str(rng.choice(list("ABCD"))), "amount": rng.uniform(5, 50)}
            for _ in range(20)
        )
        return [
            make_payment(n, physician_id=physician_id, **values | overrides)
            for n, values in enumerate(defaults)
        ]

    rows = [row for n in range(60) for row in make_physician_rows(str(n))]
    rows += make_physician_rows("payer", payer="Z") + make_physician_rows(
        "nature", nature_of_payment="Prize"
    )
    rows += make_physician_rows("amount", amount=9e4)
    top_anomalies = (
        score_physician_anomalies(create_df(spark, rows))
        .orderBy(F.desc("score"))
        .take(3)
    )
    assert all(row.physician_id == row.main_reason for row in top_anomalies)


def test_every_physician_gets_a_finite_score(spark, awkward_dir):
    rows = predictions.unusual_physician_scores(spark, awkward_dir).collect()
    physicians = {
        row["physician_id"] for row in read_table(awkward_dir, "payments")
    } - {None, ""}
    assert sorted(row.physician_id for row in rows) == sorted(physicians)
    assert all(0 <= row.score < math.inf for row in rows)

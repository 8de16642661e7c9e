"""The chance that a reported record will be disputed."""

from operator import add

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct, FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.amounts import is_finite, parse_amount_strict
from remitflow.models.features import SCORED_YEAR
from remitflow.operators.records import RAW_AMOUNT_COLUMN
from remitflow.sources.scratch import materialize

NUM_HASHED_FEATURES = 1 << 14
# The ridge penalty as a prior on the weights: it matters less the more records there are.
PRIOR_PRECISION = 5.0
_CATEGORICAL_COLUMNS = (
    "nature_of_payment",
    "form_of_payment",
    "third_party_indicator",
    "covered_recipient_type",
    "payer_id",
)


def predict_dispute_risk(records: DataFrame, year: int = SCORED_YEAR) -> DataFrame:
    """Fit a logistic regression on the program years before ``year``, and give that year's records a ``risk``."""
    status = F.col("dispute_status_for_publication")
    program_year = F.col("program_year")
    features = _features()
    described = records.withColumns(
        {**features, "disputed": F.when(status.isin("Yes", "No"), status == "Yes")}
    )
    is_training = (
        (program_year < f"{year:04d}")
        & program_year.rlike(r"\A[0-9]{4}\z")
        & status.isin("Yes", "No")
    )
    label = F.col("disputed").cast("double").alias("label")
    examples = materialize(
        described.filter(is_training).groupBy(label, *features).count(), "examples"
    )
    scored = described.filter(program_year == f"{year:04d}")

    seen, disputed = (
        n or 0
        for n in examples.agg(
            F.sum("count"), F.sum(F.col("count") * F.col("label"))
        ).first()
    )
    if disputed in (0, seen):
        return scored.select(
            "record_id", "disputed", F.lit((disputed + 1) / (seen + 2)).alias("risk")
        )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    learner = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / seen,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = learner.fit(hasher.transform(examples))
    return _add_risk_score(hasher.transform(scored), model).select(
        "record_id", "disputed", "risk"
    )


def _add_risk_score(rows: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Score with the coefficients alone.

    ``model.transform`` would ship the training summary and with it the session to every task, which
    fails in a session that has ever used an ``Observation``.
    """
    weighing = ElementwiseProduct(
        scalingVec=model.coefficients.toArray(), inputCol="features", outputCol="terms"
    )
    log_odds = F.aggregate(F.unwrap_udt("terms")["values"], F.lit(model.intercept), add)
    return weighing.transform(rows).withColumn("risk", 1 / (1 + F.exp(-log_odds)))


def _features() -> dict[str, Column]:
    amount = parse_amount_strict(F.col(RAW_AMOUNT_COLUMN))
    # In steps of a quarter of a digit, so that equal examples can be counted before the fit.
    digits = F.when(is_finite(amount), F.rint(F.log10(F.abs(amount) + 1) * 4) / 4)
    return {
        **{name: F.coalesce(name, F.lit("")) for name in _CATEGORICAL_COLUMNS},
        "amount_digits": F.coalesce(digits, F.lit(0.0)),
        "has_amount": digits.isNotNull(),
    }

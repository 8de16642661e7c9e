"""Predict the nature of a payment, to impute missing values and validate newer reports."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.text import filled
from remitflow.models.features import SCORED_YEAR, amount_bucket, paid_before
from remitflow.sources.scratch import materialize

# Feature hashing keeps the model size fixed regardless of payer cardinality.
NUM_HASHED_FEATURES = 1 << 14
SMOOTHING = 0.01


def predict_natures(payments: DataFrame, year: int = SCORED_YEAR) -> DataFrame:
    """Train naive Bayes on labelled payments before ``year`` and predict the nature of all other payments."""
    features = _features()
    is_training = filled("nature_of_payment") & paid_before(year)
    features_df = payments.withColumns(features)
    # Aggregate identical examples into weighted rows so that the estimator reads far fewer rows.
    train_df = materialize(
        features_df.filter(is_training).groupBy("nature_of_payment", *features).count(),
        "examples",
    )
    scoring_df = features_df.filter(~is_training)
    if train_df.isEmpty():
        return scoring_df.select(
            "_id",
            "nature_of_payment",
            F.lit(None).cast("string").alias("predicted_nature"),
        )

    indexer = StringIndexer(
        inputCol="nature_of_payment", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(train_df)
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    estimator = NaiveBayes(
        smoothing=SMOOTHING, weightCol="count", rawPredictionCol="", probabilityCol=""
    )
    model = Pipeline(stages=[hasher, estimator]).fit(indexer_model.transform(train_df))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_nature", labels=indexer_model.labels
    )
    return label_decoder.transform(model.transform(scoring_df)).select(
        "_id", "nature_of_payment", "predicted_nature"
    )


def _features() -> dict[str, Column]:
    amount = F.col("amount")
    # Negotiated fees tend to be round amounts, whereas meals and travel are billed at actual cost.
    is_round = (amount % 0.5 == 0).cast("string")
    return {
        "amount_kind": F.concat_ws("/", amount_bucket(amount, 2), is_round),
        "payer_name": F.coalesce("payer", F.lit("")),
        "to_physician": filled("physician_id"),
    }

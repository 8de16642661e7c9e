"""ML pipelines that train and apply a model in a single run."""

from pyspark.sql import DataFrame, SparkSession

from remitflow.models.amount import expected_amounts
from remitflow.models.disputes import predict_dispute_risk
from remitflow.models.nature import predict_natures
from remitflow.models.next_payer import next_payers
from remitflow.models.segments import segment_physicians
from remitflow.models.specialty import impute_fields
from remitflow.models.unusual import score_physician_anomalies
from remitflow.sources import datasets


def nature_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the nature of payment for payments from 2024 onward and those missing a nature or valid date."""
    return predict_natures(datasets.payments(spark, data_dir))


def expected_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the amount for payments from 2024 onward and those missing a positive amount or valid date."""
    return expected_amounts(datasets.payments(spark, data_dir))


def physician_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster physicians into five segments, ordered from lowest to highest paid."""
    return segment_physicians(datasets.payments(spark, data_dir))


def specialty_field_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each physician's reported specialty field and the field imputed from their payers."""
    return impute_fields(datasets.payments(spark, data_dir))


def dispute_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the dispute probability for each record in program year 2024."""
    return predict_dispute_risk(datasets.records(spark, data_dir))


def next_payer_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the five most likely new payers for each physician, as of the end of 2023."""
    return next_payers(datasets.payments(spark, data_dir))


def unusual_physician_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute physician anomaly scores within each specialty field from payers, natures of payment and amounts."""
    return score_physician_anomalies(datasets.payments(spark, data_dir))

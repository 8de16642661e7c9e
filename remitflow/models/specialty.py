"""Infer each physician's specialty field from their payers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions.text import filled
from remitflow.models.features import most_frequent_physician_fields
from remitflow.operators.joins import join_summary
from remitflow.operators.ranking import argmax, ranking_order
from remitflow.sources.scratch import materialize

# A payer is evidence for a field if it is at least this many times as likely to pay physicians in it as outside it.
MIN_LIKELIHOOD_RATIO = 2.0
# Fraction of a payer's physicians assumed to be paid by chance, regardless of field.
CHANCE_SHARE = 0.02


def impute_fields(payments: DataFrame) -> DataFrame:
    """Return each physician's ``known_field`` and the ``predicted_field`` inferred from their payers.

    Uses naive Bayes over physician counts, where a payer contributes only to fields that meet
    ``MIN_LIKELIHOOD_RATIO``. Predictions are leave-one-out: the physician is subtracted from every count,
    so their own label does not leak and agreement with it measures held-out accuracy. Physicians with
    no payer evidence fall back to the most common field among the other physicians.
    """
    physicians = materialize(
        most_frequent_physician_fields(payments).withColumnRenamed(
            "field", "known_field"
        ),
        "physicians",
    )
    fields = materialize(_count_known(physicians, "in_field"), "fields")
    known_count = float(fields.agg(F.sum("in_field")).first()[0] or 0)
    links = (
        payments.filter(filled("physician_id", "payer"))
        .select("physician_id", "payer")
        .distinct()
    )
    links = materialize(join_summary(links, physicians, ["physician_id"]), "links")

    evidence = _subtract_own_contribution(
        join_summary(
            links, _count_payer_field_evidence(links, fields, known_count), ["payer"]
        )
    ).filter(_meets_likelihood_ratio())
    paid, prior = F.col("paid"), F.col("prior")
    pseudo_count = prior * (1 + CHANCE_SHARE * (paid + F.col("paid_elsewhere")))
    predictions = (
        evidence.withColumn(
            "prior", F.col("in_field") / (F.col("in_field") + F.col("elsewhere"))
        )
        .groupBy("physician_id", "field", prior)
        .agg((F.log(prior) + F.sum(F.log1p(paid / pseudo_count))).alias("score"))
        .groupBy("physician_id")
        # Round scores so that floating-point summation order does not affect tie-breaking.
        .agg(argmax(F.rint(F.col("score") * 1e6), F.col("field")).label.alias("field"))
    )
    predicted_field = F.coalesce("field", _leave_one_out_mode(fields)).alias(
        "predicted_field"
    )
    return physicians.join(predictions, "physician_id", "left").select(
        "physician_id", "known_field", predicted_field
    )


def _count_known(df: DataFrame, count_col: str, *group_cols: str) -> DataFrame:
    labelled = df.filter(filled("known_field")).withColumnRenamed(
        "known_field", "field"
    )
    return labelled.groupBy(*group_cols, "field").agg(F.count("*").alias(count_col))


def _count_payer_field_evidence(
    links: DataFrame, fields: DataFrame, known_count: float
) -> DataFrame:
    """Count total and paid physicians inside and outside the field for each candidate (payer, field) pair."""
    counts = join_summary(
        _count_known(links, "paid", "payer"), fields, ["field"]
    ).withColumns(
        {
            "paid_elsewhere": F.sum("paid").over(Window.partitionBy("payer"))
            - F.col("paid"),
            "elsewhere": known_count - F.col("in_field"),
        }
    )
    # The slack retains every field that could meet the threshold once a physician is left out.
    return materialize(counts.filter(_meets_likelihood_ratio(slack=1)), "evidence")


def _meets_likelihood_ratio(slack: int = 0) -> Column:
    paid = F.col("paid")
    paid_elsewhere = F.col("paid_elsewhere") - slack
    return (paid > 0) & (
        paid * F.col("elsewhere")
        >= MIN_LIKELIHOOD_RATIO * paid_elsewhere * (F.col("in_field") - slack)
    )


def _subtract_own_contribution(evidence: DataFrame) -> DataFrame:
    is_same_field = F.col("known_field").eqNullSafe(F.col("field")).cast("int")
    is_other_field = filled("known_field").cast("int") - is_same_field
    own_counts = {
        "paid": is_same_field,
        "in_field": is_same_field,
        "paid_elsewhere": is_other_field,
        "elsewhere": is_other_field,
    }
    return evidence.withColumns(
        {name: F.col(name) - own_count for name, own_count in own_counts.items()}
    )


def _leave_one_out_mode(fields: DataFrame) -> Column:
    """Return the most common field among other physicians, or null if none. It is always one of the overall top two."""
    candidates = [
        F.struct(
            F.lit(0).alias("minus_others"), F.lit(None).cast("string").alias("field")
        )
    ]
    for field, field_count in fields.orderBy(
        *ranking_order(F.col("in_field"), "field")
    ).take(2):
        other_count = field_count - F.col("known_field").eqNullSafe(field).cast("int")
        candidates.append(
            F.struct((-other_count).alias("minus_others"), F.lit(field).alias("field"))
        )
    return F.array_min(F.array(*candidates)).field

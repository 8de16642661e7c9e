"""Column profiling and validation for a batch of wide records."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.amounts import is_number
from remitflow.functions.dates import parse_date
from remitflow.functions.text import filled, matching_condition_names
from remitflow.operators.columns import computed_once
from remitflow.operators.ranking import argmax
from remitflow.operators.records import RAW_AMOUNT_COLUMN

_COLUMNS_PER_TASK = 10


def profile_columns(records: DataFrame) -> DataFrame:
    """Profile each string column: missing, non-empty and distinct counts, maximum length and most frequent value.

    All columns are profiled in one pass by unpivoting to (position, value) pairs, which are counted before the shuffle.
    """
    value = F.col("value")
    frequency = F.col("repeats")
    value_counts = (
        _unpivot_columns(records)
        .filter(value != "")
        .groupBy("position", value)
        .agg(F.count("*").alias("repeats"))
    )
    # Add a placeholder row per column so that entirely empty columns still appear in the output.
    placeholder_rows = records.sparkSession.range(
        len(records.columns), numPartitions=1
    ).select(F.col("id").cast("int"), F.lit(None), F.lit(0))
    most_frequent = argmax(frequency, value)
    return (
        value_counts.union(placeholder_rows)
        .groupBy("position")
        .agg(
            (records.count() - F.sum(frequency)).alias("missing"),
            F.sum(frequency).alias("filled"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent.label.alias("top_value"),
            F.coalesce(most_frequent.value, F.lit(0)).alias("top_count"),
        )
        .select(F.get(F.lit(records.columns), "position").alias("column_name"), "*")
        .drop("position")
    )


def _unpivot_columns(records: DataFrame) -> DataFrame:
    """Unpivot to (position, value) rows in batches, so each task reads only a few columns of a columnar file."""

    def unpivot_batch(start: int) -> DataFrame:
        values = F.array(*records.columns[start : start + _COLUMNS_PER_TASK])
        unpivoted = records.select(F.posexplode(values).alias("position", "value"))
        return unpivoted.withColumn("position", F.col("position") + start)

    return reduce(
        DataFrame.union,
        map(unpivot_batch, range(0, len(records.columns), _COLUMNS_PER_TASK)),
    )


def get_validation_rules() -> dict[str, Column]:
    """Map each validation rule name to a condition that is true when a record violates it."""
    payment_date = F.col("date_of_payment")
    has_valid_date = parse_date(payment_date).isNotNull()
    return {
        "no_record_id": ~filled("record_id"),
        "no_recipient": ~filled("physician_profile_id")
        & ~filled("teaching_hospital_id"),
        "bad_amount": ~is_number(F.col(RAW_AMOUNT_COLUMN)),
        "bad_date": ~has_valid_date,
        "wrong_year": ~F.col("program_year").eqNullSafe(payment_date.substr(-4, 4))
        & has_valid_date,
    }


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return records that fail validation, with the names of the violated rules in ``broken_rules``."""
    return computed_once(
        records, "broken_rules", matching_condition_names(get_validation_rules())
    ).filter(F.size("broken_rules") > 0)


def count_violations_per_payer(
    records: DataFrame, invalid_records: DataFrame
) -> DataFrame:
    """Count total records, invalid records and violations of each rule per reporting payer.

    ``invalid_records`` is the output of ``find_invalid_records``.
    """
    violations = F.col("broken_rules")
    combined = records.select("payer_id").unionByName(
        invalid_records.select("payer_id", violations), allowMissingColumns=True
    )
    return combined.groupBy("payer_id").agg(
        F.count_if(violations.isNull()).alias("records"),
        *(
            F.count_if(F.array_contains(violations, name)).alias(name)
            for name in get_validation_rules()
        ),
        F.count(violations).alias("bad_records"),
    )

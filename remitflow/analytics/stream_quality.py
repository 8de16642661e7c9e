"""Streaming data quality checks: zeroed amounts, offset gaps, late messages and batch/stream parsing mismatches."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions.amounts import is_number, parse_amount_strict
from remitflow.functions.csv_fields import remove_quotes
from remitflow.functions.dates import to_microseconds
from remitflow.functions.text import matching_condition_names
from remitflow.operators.columns import computed_once
from remitflow.operators.files import validate_lines, is_valid_record
from remitflow.operators.messages import accepted_payments, parse_messages
from remitflow.schemas import LINE_ID, PAYMENT_COLUMNS

OFFSETS_PER_BLOCK = 1 << 15


def summarize_zeroed_amounts(messages: DataFrame) -> DataFrame:
    """Count amounts the stream defaulted to 0.0 by payer and cause, and sum those recoverable by removing quotes."""
    unquoted_amount = remove_quotes(F.col("amount_text"))
    cause = (
        F.when(F.trim(unquoted_amount) == "", "empty")
        .when(is_number(unquoted_amount), "quoted")
        .otherwise("text")
    )
    return (
        accepted_payments(messages)
        .filter(~is_number(F.col("amount_text")))
        .groupBy("payer", cause.alias("cause"))
        .agg(
            F.count("*").alias("messages"),
            F.sum(parse_amount_strict(unquoted_amount)).alias("recoverable_total"),
        )
    )


def audit_offsets(
    messages: DataFrame,
    lateness_threshold: timedelta = timedelta(seconds=60),
    block_size: int = OFFSETS_PER_BLOCK,
) -> DataFrame:
    """Report missing offsets and message lateness per topic partition.

    Lateness is measured against the maximum timestamp at earlier offsets. This running maximum is computed
    within blocks of offsets and then across block maxima, so a large partition is spread over many tasks.
    """
    partition_cols = ["topic", "partition_id"]
    offset = F.col("msg_offset")
    timestamps = messages.select(
        *partition_cols,
        offset,
        (offset - F.pmod(offset, F.lit(block_size))).alias("block"),
        F.unix_micros("published_at").alias("stamp"),
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_block_maxima = (
        timestamps.groupBy(*partition_cols, "block")
        .agg(F.max("stamp").alias("newest"))
        .withColumn(
            "newest",
            F.max("newest").over(
                preceding_window.partitionBy(*partition_cols).orderBy("block")
            ),
        )
    )
    block_running_max = F.max("stamp").over(
        preceding_window.partitionBy(*partition_cols, "block").orderBy(offset)
    )
    return (
        timestamps.join(prior_block_maxima, [*partition_cols, "block"])
        .withColumn(
            "lateness",
            F.greatest("newest", block_running_max, "stamp") - F.col("stamp"),
        )
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("messages"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            (F.max(offset) - F.min(offset) - F.count("*") + 1).alias("missing_offsets"),
            F.count_if(F.col("lateness") > to_microseconds(lateness_threshold)).alias(
                "late_messages"
            ),
            F.expr("max(lateness) div 1000").alias("max_late_ms"),
        )
    )


def find_parsing_mismatches(lines: DataFrame) -> DataFrame:
    """Find lines for which batch parsing (by header) and stream parsing (by position) give different results."""
    batch, stream = F.col("batch"), F.col("stream")
    payment = F.struct(*PAYMENT_COLUMNS)
    batch_parsed = computed_once(
        validate_lines(lines).filter("is_record"),
        "batch",
        F.when(is_valid_record(), payment),
    )
    stream_parsed = parse_messages(
        batch_parsed.select(*LINE_ID, "line_text", batch), "line_text"
    )
    mismatched_cols = matching_condition_names(
        {name: ~batch[name].eqNullSafe(stream[name]) for name in PAYMENT_COLUMNS}
    )
    difference = (
        F.when(batch.isNull(), "batch_rejects")
        .when(stream.isNull(), "stream_rejects")
        .otherwise(F.array_join(mismatched_cols, ","))
    )
    combined = computed_once(
        stream_parsed, "stream", F.when(F.col("accepted"), payment)
    )
    return combined.filter(~batch.eqNullSafe(stream)).select(
        *LINE_ID,
        batch["_id"].alias("batch_key"),
        stream["_id"].alias("stream_key"),
        difference.alias("difference"),
    )

"""Load incoming CSV files into the keyed table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.operators.files import (
    validate_lines,
    summarize_file_validation,
    is_valid_record,
)
from remitflow.operators.joins import semi_join
from remitflow.operators.ranking import max_row_per_key
from remitflow.schemas import LINE_ID, PAYMENT_COLUMNS
from remitflow.sources.commits import BatchId
from remitflow.sources.keyed_table import KeyedTable
from remitflow.sources.scratch import materialize

log = logging.getLogger(__name__)

_REJECTION_SCHEMA = """file_id bigint, records bigint, broken_lines bigint, bad_amounts bigint, first_bad_line bigint,
    missing_columns int"""
_QUARANTINE_SCHEMA = "file_id bigint, line_no bigint, reason string, line_text string"


class ValidatedBatch(NamedTuple):
    """A validated batch of files: one validation result per file, and all records from the accepted files."""

    verdicts: DataFrame
    records: DataFrame

    def store(self, table: KeyedTable, batch_id: BatchId | None = None) -> None:
        """Record every rejected file in the table's ``refused_files`` before upserting the records."""
        rejected = self.verdicts.filter(~F.col("accepted"))
        count, first = rejected.agg(
            F.count("*"), F.min(F.struct(*rejected.columns))
        ).first()
        if count:
            rejections = refused_files(table)
            rejections.put(rejected)
            log.warning(
                "refused %d files, all listed in %s; the first: %s",
                count,
                rejections.location,
                first.asDict(),
            )
        _store(self.records, table, batch_id)


def refused_files(table: KeyedTable) -> KeyedTable:
    """Get or create the table of files rejected by strict loads into ``table``, with their validation errors."""
    return KeyedTable.create(
        table.spark,
        f"{table.location}/refused_files",
        _REJECTION_SCHEMA,
        ["file_id"],
        exist_ok=True,
    )


def validate(lines: DataFrame) -> ValidatedBatch:
    """Parse the files once and determine which ones the strict load accepts, without loading them."""
    validated = materialize(validate_lines(lines).drop("line_text"), "lines")
    file_results = materialize(summarize_file_validation(validated), "verdicts")
    records = semi_join(
        validated.filter("is_record"), file_results.filter("accepted"), ["file_id"]
    )
    return ValidatedBatch(file_results, records.select(*LINE_ID, *PAYMENT_COLUMNS))


def load_files(lines: DataFrame, table: KeyedTable) -> ValidatedBatch:
    """Run a strict load, rejecting any file that has an invalid line or is missing a required column."""
    validated_batch = validate(lines)
    validated_batch.store(table)
    return validated_batch


def load_good_lines(
    lines: DataFrame, table: KeyedTable, quarantine_path: str
) -> DataFrame:
    """Run a lenient load, upserting valid lines and writing invalid ones to the table at ``quarantine_path``.

    Returns the outcome of each record. The quarantine table is keyed by file and line, so writes to it
    are idempotent when the same files are reloaded.
    """
    is_invalid = F.col("problem").isNotNull()
    validated = materialize(
        validate_lines(lines).withColumn(
            "line_text", F.when(is_invalid, F.col("line_text"))
        ),
        "lines",
    )
    valid = validated.filter(is_valid_record())
    invalid = validated.filter(is_invalid)
    existing_rows = table.lookup(valid.select("_id"))

    quarantine_table = KeyedTable.create(
        table.spark, quarantine_path, _QUARANTINE_SCHEMA, LINE_ID, exist_ok=True
    )
    quarantine_table.upsert(invalid.withColumnRenamed("problem", "reason"))
    _store(valid, table)

    quarantined = invalid.select(
        *LINE_ID,
        F.col("problem").alias("outcome"),
        F.lit(None).cast("string").alias("_id"),
    )
    return _classify_load_outcomes(valid, existing_rows).unionByName(quarantined)


def _store(
    records: DataFrame, table: KeyedTable, batch_id: BatchId | None = None
) -> None:
    table.upsert(records, order=LINE_ID, written_by="file", batch=batch_id)


def _classify_load_outcomes(valid: DataFrame, existing_rows: DataFrame) -> DataFrame:
    replaced = existing_rows.select("_id", F.lit("replaced").alias("outcome"))
    latest = (
        max_row_per_key(valid, ["_id"], LINE_ID)
        .join(replaced, "_id", "left")
        .fillna({"outcome": "inserted"})
    )
    # Join back on the line id rather than the key to avoid skew, as one key may appear on very many lines.
    lines = valid.join(latest.drop("_id"), list(LINE_ID), "left").fillna(
        {"outcome": "superseded"}
    )
    return lines.select(*LINE_ID, "outcome", "_id")

"""Archive stale rows left under their old key after a physician or date correction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from remitflow.operators.columns import computed_once
from remitflow.operators.joins import join_summary
from remitflow.operators.key_filter import split_by_key_filter
from remitflow.operators.ranking import max_row_per_key
from remitflow.schemas import MESSAGE_ORDER, PAYMENT_SCHEMA
from remitflow.sources.keyed_table import (
    PLAIN_JOIN_BYTES,
    SIGN,
    KeyedTable,
    build_signed_changes,
)
from remitflow.sources.scratch import materialize

_ARCHIVE = StructType(
    [*PAYMENT_SCHEMA.fields, StructField("replaced_by", StringType())]
)


class RetiredPaymentArchive:
    """Archive of a table's retired rows. ``replaced_by`` holds the key that superseded each row."""

    def __init__(self, table: KeyedTable, location: str):
        self._table = table
        self._archive = KeyedTable.create(
            table.spark, location, _ARCHIVE, ["_id"], exist_ok=True
        )

    def retire_rekeyed(self, messages: DataFrame) -> None:
        """Move a row to the archive if the latest message (_id and position) for its record id has a different key.

        The archive is written first, so an interrupted run loses no data and is safe to rerun. Keys that
        a later correction has restored to the table are removed from the archive.
        """
        latest_messages = max_row_per_key(
            _with_record_id(messages), ["record"], [*MESSAGE_ORDER, "_id"]
        )
        current_keys = materialize(
            latest_messages.select("record", F.col("_id").alias("replaced_by")),
            "records",
        )
        payments = _with_record_id(self._table.read())
        if self._table.size() > PLAIN_JOIN_BYTES:
            payments = split_by_key_filter(
                payments, current_keys, ["record"]
            ).candidates
        payments = join_summary(payments, current_keys, ["record"]).drop("record")
        retired = materialize(
            payments.filter(F.col("_id") != F.col("replaced_by")), "retired"
        )
        archived = self._archive.read()
        restored = archived.join(
            self._table.lookup(archived.select("_id")), "_id", "left_semi"
        )
        self._archive.apply_changes(build_signed_changes(restored, retired))
        self._table.apply_changes(retired.withColumn(SIGN, F.lit(-1)))

    def read(self) -> DataFrame:
        return self._archive.read()


def _with_record_id(df: DataFrame) -> DataFrame:
    """Extract the numeric record id at the end of the key into ``record``, dropping rows without one."""
    return computed_once(
        df, "record", F.regexp_extract("_id", r"_([0-9]+)\z", 1)
    ).filter(F.col("record") != "")

"""Totals per nature of payment, maintained incrementally from a keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.analytics.rankings import totals
from remitflow.functions.amounts import round_to_dollars
from remitflow.operators.joins import semi_join
from remitflow.sources.commits import BatchId
from remitflow.sources.keyed_table import SIGN, KeyedTable
from remitflow.sources.scratch import cached

_NATURE_COLUMN = "nature_of_payment"
_TOTALS_SCHEMA = "nature_of_payment string, cnt bigint, total double"
# Subtracting an amount this large, or an infinite one, cannot restore the precision lost when it was added.
_PRECISION_LOSS_THRESHOLD = 1e12


class NatureTotals:
    """Maintains counts and whole-dollar totals incrementally from the source table's changes.

    Register it as a follower of ``PaymentIngest`` to update it with each batch. The stored totals record
    the source version they reflect, so each change is applied exactly once across restarts. From the source table,
    a batch reads only its own rows and, for each key, the one page that may hold the row being replaced.
    """

    def __init__(self, table: KeyedTable, location: str):
        self._table = table
        self._totals = KeyedTable.create(
            table.spark, location, _TOTALS_SCHEMA, [_NATURE_COLUMN], exist_ok=True
        )
        if self._totals.is_new():
            version = table.version()
            self._totals.upsert(
                _added_up(table.read(version)), batch=BatchId(table.location, version)
            )

    def sync(self) -> None:
        """Retract replaced rows from the totals and add updated and inserted rows."""
        applied_version = self._totals.last_batch(self._table.location)
        version = self._table.version()
        if applied_version == version:
            return
        sign = F.col(SIGN)
        dollars = F.coalesce(round_to_dollars(F.col("amount")), F.lit(0.0))
        deltas = self._table.changes_between(applied_version, version).select(
            _NATURE_COLUMN,
            sign.alias("cnt"),
            (sign * dollars).alias("total"),
            ((sign < 0) & (F.abs(dollars) >= _PRECISION_LOSS_THRESHOLD)).alias(
                "inexact"
            ),
        )
        updated_df = (
            deltas.unionByName(self._totals.read().withColumn("inexact", F.lit(False)))
            .groupBy(_NATURE_COLUMN)
            .agg(
                F.sum("cnt").alias("cnt"),
                F.sum("total").alias("total"),
                F.bool_or("inexact").alias("inexact"),
            )
        )
        with cached(updated_df):
            self._totals.upsert(
                self._repaired(updated_df, version),
                batch=BatchId(self._table.location, version),
            )

    def read(self) -> DataFrame:
        """Return one row for each nature of payment with at least one payment."""
        return self._totals.read().filter(F.col("cnt") > 0)

    def _repaired(self, updated_df: DataFrame, version: int) -> DataFrame:
        """Return the updated totals, recomputing those where a retraction would lose precision."""
        updated_df = updated_df.withColumn(
            "total", F.when(F.col("cnt") > 0, F.col("total")).otherwise(0.0)
        )
        needs_recompute = F.col("inexact") & (F.col("cnt") > 0)
        if updated_df.filter(needs_recompute).isEmpty():
            return updated_df
        recomputed_df = semi_join(
            _added_up(self._table.read(version)),
            updated_df.filter(needs_recompute),
            [_NATURE_COLUMN],
        )
        return (
            updated_df.filter(~needs_recompute)
            .drop("inexact")
            .unionByName(recomputed_df)
        )


def _added_up(payments: DataFrame) -> DataFrame:
    return totals(payments, _NATURE_COLUMN, rounded=True).withColumn(
        "total", F.coalesce("total", F.lit(0.0))
    )

"""Streaming aggregation of revenue per physician."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.amounts import is_finite
from remitflow.functions.keys import extract_first_key_part
from remitflow.operators.messages import accepted_payments
from remitflow.schemas import MESSAGE_ORDER
from remitflow.sources.commits import BatchId
from remitflow.sources.keyed_table import SIGN, KeyedTable, build_signed_changes
from remitflow.sources.scratch import cached
from remitflow.sources.topics import Topics
from remitflow.streaming.job import MicroBatchJob, job_inputs
from remitflow.streaming.latest import stream_latest_per_key

_PAYMENTS_SCHEMA = "_id string, key_start string, physician_id string, amount double, published_at timestamp"
_REVENUES_SCHEMA = "physician_id string, cnt bigint, revenue double, max_amount double, last_published_at timestamp"
# Retracting an amount this many times larger than the remaining total would leave mostly rounding error.
_PRECISION_LOSS_RATIO = 1e4


class PhysicianRevenue(MicroBatchJob):
    """Maintains revenue per physician, counting only the latest version of each payment.

    Each batch updates the aggregates incrementally by retracting old versions and adding new ones. A physician's
    aggregates are recomputed only when a retraction removes a maximum or is large enough to cause precision loss.
    """

    output_mode = "update"

    def __init__(self, topics: Topics, folder: str):
        super().__init__(topics.spark, folder, job_inputs(topics))
        self._topics = topics
        # All versions of a payment share a key prefix, so it can be part of the table key to allow prefix lookups.
        key_cols = ["_id", "key_start"]
        self._payments = KeyedTable.create(
            self.spark, f"{folder}/payments", _PAYMENTS_SCHEMA, key_cols, exist_ok=True
        )
        self._revenues = KeyedTable.create(
            self.spark,
            f"{folder}/revenues",
            _REVENUES_SCHEMA,
            ["physician_id"],
            exist_ok=True,
        )

    def source(self) -> DataFrame:
        payments = accepted_payments(self._topics.subscribe()).select(
            "_id", "physician_id", "amount", *MESSAGE_ORDER
        )
        return stream_latest_per_key(payments, ["_id"]).withColumn(
            "key_start", extract_first_key_part(F.col("_id"))
        )

    def process(self, batch_df: DataFrame, batch: BatchId) -> None:
        # Write replayed batches too, so that Spark saves its state. The upsert is idempotent.
        self._payments.put(batch_df)
        applied_version = max(self._revenues.last_batch(self._payments.location), 0)
        version = self._payments.version()
        with cached(
            self._payments.changes_between(applied_version, version)
        ) as changes, cached(self._moved(changes)) as updated_df:
            current_df = updated_df.filter(F.col("is_exact") & (F.col("cnt") > 0)).drop(
                "is_exact"
            )
            ids_to_recompute = updated_df.filter(
                ~F.col("is_exact") & (F.col("cnt") > 0)
            ).select("physician_id")
            if not ids_to_recompute.isEmpty():
                current_df = current_df.union(self._added_up(ids_to_recompute))
            revenue_changes = build_signed_changes(
                updated_df.drop("is_exact"), current_df
            )
            self._revenues.apply_changes(
                revenue_changes, BatchId(self._payments.location, version)
            )

    def read(self) -> DataFrame:
        """Return the revenue aggregates, one row per physician."""
        return self._revenues.read()

    def _moved(self, changes: DataFrame) -> DataFrame:
        """Apply changes to the affected physicians' aggregates. ``is_exact`` marks those that need no recompute."""
        sign = F.col(SIGN)
        amount = F.col("amount")
        published_at = F.col("published_at")
        metric_cols = (
            sign.alias("cnt"),
            (sign * amount).alias("sum"),
            amount,
            published_at,
        )
        deltas = changes.select("physician_id", *metric_cols, sign)
        stored_df = self._revenues.lookup(changes.select("physician_id")).withColumn(
            SIGN, F.lit(0)
        )

        def max_for_sign(column: Column, target_sign: int) -> Column:
            return F.max(F.when(sign == target_sign, column))

        def is_max_valid(column: Column) -> Column:
            return (max_for_sign(column, -1) < max_for_sign(column, 0)) | (
                max_for_sign(column, -1) <= max_for_sign(column, 1)
            )

        max_retracted = max_for_sign(F.abs(amount), -1)
        keeps_precision = is_finite(max_retracted) & (
            max_retracted <= _PRECISION_LOSS_RATIO * F.abs(F.sum("sum"))
        )
        is_exact = max_retracted.isNull() | (
            is_max_valid(amount) & is_max_valid(published_at) & keeps_precision
        ).eqNullSafe(True)
        return (
            deltas.union(stored_df)
            .groupBy("physician_id")
            .agg(
                F.sum("cnt").alias("cnt"),
                F.sum("sum").alias("revenue"),
                F.max(amount).alias("max_amount"),
                F.max(published_at).alias("last_published_at"),
                is_exact.alias("is_exact"),
            )
        )

    def _added_up(self, physicians: DataFrame) -> DataFrame:
        payments = self._payments.lookup(
            physicians.select(
                extract_first_key_part(F.col("physician_id")).alias("key_start")
            )
        )
        agg_exprs = (
            F.count("*"),
            F.sum("amount"),
            F.max("amount"),
            F.max("published_at"),
        )
        return (
            payments.groupBy("physician_id")
            .agg(*agg_exprs)
            .join(physicians, "physician_id", "left_semi")
        )

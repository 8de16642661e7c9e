"""Streaming alerts for large payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.functions.text import filled
from remitflow.operators.joins import join_summary
from remitflow.operators.messages import accepted_payments
from remitflow.schemas import MESSAGE_ID
from remitflow.sources.commits import BatchId
from remitflow.sources.keyed_table import KeyedTable
from remitflow.sources.scratch import cached
from remitflow.sources.tables import AppendTable
from remitflow.sources.topics import Topics
from remitflow.streaming.job import MicroBatchJob, job_inputs

_LINK_KEY = ["physician_id", "payer"]
_HISTORY_SCHEMA = "physician_id string, payer string, cnt bigint, max_amount double"
_ALERTS_SCHEMA = """topic string, partition_id bigint, msg_offset bigint, _id string, physician_id string, payer string,
    amount double, stored_cnt bigint, stored_max double, new_payer boolean"""


class LargePaymentAlerts(MicroBatchJob):
    """Emits an alert for each payment message of at least ``threshold``, enriched with the physician's history.

    On its first run, the job aggregates the stored payments to one row per physician and payer, sorted by
    physician. Each micro-batch reads only the Parquet pages for physicians with alerts in that batch.
    """

    def __init__(
        self,
        topics: Topics,
        payments: KeyedTable,
        folder: str,
        threshold: float = 10_000,
    ):
        super().__init__(topics.spark, folder, job_inputs(topics, table=payments))
        self._topics, self._threshold = topics, threshold
        self._alerts = AppendTable.create(
            self.spark, f"{folder}/alerts", _ALERTS_SCHEMA, exist_ok=True
        )
        self._history = KeyedTable.create(
            self.spark, f"{folder}/history", _HISTORY_SCHEMA, _LINK_KEY, exist_ok=True
        )
        if self._history.is_new():
            by_physician_payer = (
                payments.read().filter(filled("physician_id")).groupBy(*_LINK_KEY)
            )
            history = by_physician_payer.agg(
                F.count("*").alias("cnt"), F.max("amount").alias("max_amount")
            )
            self._history.fill(history, payments.size())

    def source(self) -> DataFrame:
        large_payments = accepted_payments(self._topics.subscribe()).filter(
            F.col("amount") >= self._threshold
        )
        return large_payments.select(*MESSAGE_ID, "_id", *_LINK_KEY, "amount")

    def process(self, batch_df: DataFrame, batch: BatchId) -> None:
        with cached(batch_df):
            # The count also populates the cache, giving the planner accurate size statistics for the joins.
            if batch_df.count() == 0:
                return
            history = self._history.lookup(batch_df.select("physician_id"))
            physician_stats = history.groupBy("physician_id").agg(
                F.sum("cnt").alias("stored_cnt"),
                F.max("max_amount").alias("stored_max"),
            )
            enriched = join_summary(
                join_summary(batch_df, physician_stats, ["physician_id"], "left"),
                history,
                _LINK_KEY,
                "left",
            )
            alerts = enriched.withColumns(
                {
                    "stored_cnt": F.coalesce("stored_cnt", F.lit(0)),
                    "new_payer": F.col("cnt").isNull(),
                }
            )
            self._alerts.append(alerts, batch)

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._alerts.read()

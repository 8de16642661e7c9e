"""Ingestion of CSV messages from topics into the keyed payments table."""

import logging
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.operators.messages import (
    accepted_payments,
    defect_reason,
    fail_on_rejected,
    parse_messages,
)
from remitflow.schemas import MESSAGE_ID, MESSAGE_ORDER, PAYMENT_COLUMNS
from remitflow.sources.commits import BatchId
from remitflow.sources.filesystem import FileSystem, unique_name
from remitflow.sources.keyed_table import KeyedTable
from remitflow.sources.scratch import cached
from remitflow.sources.tables import AppendTable
from remitflow.sources.topics import Topics
from remitflow.streaming.job import MicroBatchJob, job_inputs
from remitflow.streaming.latest import stream_latest_per_key, read_latest_from_state

log = logging.getLogger(__name__)

ROWS_SHOWN = 3
_QUARANTINE_SCHEMA = "topic string, partition_id bigint, msg_offset bigint, reason string, msg_value string"


class DerivedView(Protocol):
    """A materialized view, such as running totals, that can be synced with its source table."""

    def sync(self) -> None: ...


class PaymentIngest(MicroBatchJob):
    """Parses messages, upserts payments by ``_id``, and quarantines rejected messages.

    ``topic_names`` lists the topics to read (None for all), and ``derived_views`` are synced after each
    micro-batch. With ``fail_fast``, a rejected message fails the job before its batch is written.

    A message is written only if it is the latest for its key in this stream, by ``MESSAGE_ORDER``. It then
    overwrites the stored row regardless of which writer produced it. Timestamps are never compared across jobs.
    """

    output_mode = "update"

    def __init__(
        self,
        topics: Topics,
        topic_names: Sequence[str] | None,
        table: KeyedTable,
        folder: str,
        derived_views: Sequence[DerivedView] = (),
        fail_fast: bool = False,
    ):
        super().__init__(topics.spark, folder, job_inputs(topics, topic_names, table))
        self.table = table
        self.quarantine = AppendTable.create(
            self.spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, exist_ok=True
        )
        self._topics, self._names = topics, topic_names
        self._followers = derived_views
        self._fail_fast = fail_fast

    def source(self) -> DataFrame:
        is_rejected = ~F.col("accepted")
        parsed = parse_messages(self._topics.subscribe(self._names)).select(
            *MESSAGE_ORDER,
            *PAYMENT_COLUMNS,
            # A unique key lets each rejected message survive deduplication, avoiding a second parsing pass.
            F.when(is_rejected, F.concat_ws("/", *MESSAGE_ID)).alias("rejected_at"),
            F.when(is_rejected, defect_reason()).alias("reason"),
            F.when(is_rejected, F.col("msg_value")).alias("msg_value"),
        )
        return stream_latest_per_key(parsed, ["_id", "rejected_at"])

    def process(self, batch_df: DataFrame, batch: BatchId) -> None:
        with cached(batch_df):
            payments = batch_df.filter(F.isnull("rejected_at"))
            rejected = batch_df.filter(F.isnotnull("rejected_at"))
            if rejected.count():
                if self._fail_fast:
                    fail_on_rejected(rejected)
                self.quarantine.append(rejected, batch)
            self.table.put(payments, "stream", batch)
            if log.isEnabledFor(logging.INFO):
                for payment in payments.select(*PAYMENT_COLUMNS).take(ROWS_SHOWN):
                    log.info("batch %d: %s", batch.number, payment.asDict())
        for view in self._followers:
            view.sync()

    def latest_messages(self) -> DataFrame:
        """Return the position of the latest accepted message and the ``messages`` count for each ``_id``."""
        if FileSystem(self.spark, self.folder).names_in(f"{self._checkpoint}/commits"):
            state_df = read_latest_from_state(self.spark, self._checkpoint)
        else:
            state_df = self.spark.read.schema(self.source().schema).parquet()
        return state_df.filter(F.isnull("rejected_at")).select(
            "_id", *MESSAGE_ORDER, "messages"
        )


def backfill(messages: DataFrame, table: KeyedTable, num_batches: int) -> None:
    """Upsert archived messages as the stream would, committing one batch per publish-time interval in order."""
    published_micros = F.unix_micros("published_at")
    min_micros, max_micros = messages.agg(
        F.min(published_micros), F.max(published_micros)
    ).first()
    if min_micros is None:
        return
    writer = unique_name("backfill")
    interval_micros = (max_micros - min_micros) // num_batches + 1
    for batch_number, start in enumerate(
        range(min_micros, max_micros + 1, interval_micros)
    ):
        bounds = (
            F.timestamp_micros(F.lit(bound))
            for bound in (start, start + interval_micros - 1)
        )
        batch_df = messages.filter(F.col("published_at").between(*bounds))
        table.upsert(
            accepted_payments(batch_df),
            MESSAGE_ORDER,
            "stream",
            BatchId(writer, batch_number),
        )

"""Tail a topic without parsing its messages."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.sources.commits import BatchId
from remitflow.sources.tables import AppendTable
from remitflow.sources.topics import DEFAULT_TOPIC, Topics
from remitflow.streaming.job import MicroBatchJob, job_inputs

log = logging.getLogger(__name__)

_VALUES_SCHEMA = "partition_id bigint, msg_offset bigint, msg_value string, batch_no bigint, batch_messages bigint"


class TopicTail(MicroBatchJob):
    """Writes a topic's raw values to a table and logs each batch's count with the running ``total``.

    The optional ``show`` callback, such as ``print``, receives every value as its batch arrives. It is meant for
    interactive inspection, since it pulls the values through the driver one partition at a time.
    """

    def __init__(
        self,
        topics: Topics,
        folder: str,
        topic: str = DEFAULT_TOPIC,
        show: Callable[[str | None], None] | None = None,
    ):
        super().__init__(topics.spark, folder, job_inputs(topics, [topic]))
        self._topics = topics
        self._topic = topic
        self._show = show
        self._values = AppendTable.create(
            self.spark, f"{folder}/values", _VALUES_SCHEMA, exist_ok=True
        )
        self.total = 0 if self._values.is_new() else self._values.read().count()

    def source(self) -> DataFrame:
        return self._topics.subscribe([self._topic]).select(
            "partition_id", "msg_offset", "msg_value"
        )

    def process(self, batch_df: DataFrame, batch: BatchId) -> None:
        if batch.number <= self._values.last_batch(batch.writer):
            return
        count = batch_df.count()
        if count:
            if self._show:
                for message in batch_df.select("msg_value").toLocalIterator():
                    self._show(message.msg_value)
            output_df = batch_df.withColumns(
                {"batch_no": F.lit(batch.number), "batch_messages": F.lit(count)}
            )
            self._values.append(output_df, batch)
            self.total += count
            log.info(
                "batch %d: %d messages, %d in all", batch.number, count, self.total
            )

    def read(self) -> DataFrame:
        """Return all messages consumed so far, each with its batch number and batch size."""
        return self._values.read()

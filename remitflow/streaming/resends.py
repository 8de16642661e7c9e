"""Deduplicate messages resent by producers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.functions.dates import utc_day
from remitflow.operators.ranking import max_row_per_key
from remitflow.schemas import MESSAGE_ID
from remitflow.sources.commits import BatchId
from remitflow.sources.tables import AppendTable
from remitflow.sources.topics import Topics
from remitflow.streaming.job import MicroBatchJob, append_or_drain, job_inputs

_OUTPUT_SCHEMA = "published_day date, msg_value string, topic string, partition_id bigint, msg_offset bigint"
_DEDUP_KEY = ["published_day", "digest"]


class ResendDeduplicator(MicroBatchJob):
    """Emits each distinct line once per UTC publication day.

    Duplicates can arrive arbitrarily late, so there is no watermark. The state store holds 36 bytes per
    emitted line, and each batch looks up only its own lines.
    """

    def __init__(self, topics: Topics, folder: str):
        super().__init__(topics.spark, folder, job_inputs(topics))
        self._topics = topics
        self._passed = AppendTable.create(
            self.spark, f"{folder}/passed", _OUTPUT_SCHEMA, exist_ok=True
        )

    def source(self) -> DataFrame:
        day = utc_day(F.col("published_at"))
        digest = F.unhex(F.sha2("msg_value", 256))
        lines = self._topics.subscribe().filter(F.col("msg_value").isNotNull())
        lines = lines.select(
            day.alias("published_day"), digest.alias("digest"), "msg_value", *MESSAGE_ID
        )
        new_keys = (
            lines.select(*_DEDUP_KEY)
            .dropDuplicates()
            .withColumn("is_unseen", F.lit(True))
        )
        return lines.unionByName(new_keys, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch: BatchId) -> None:
        # The state only identifies new lines. Among duplicates in the batch, keep the highest message id.
        deduped_df = max_row_per_key(
            batch_df,
            _DEDUP_KEY,
            [*MESSAGE_ID, "msg_value"],
            F.max("is_unseen").alias("passes"),
        )
        append_or_drain(self._passed, deduped_df.filter("passes"), batch)

    def read(self) -> DataFrame:
        """Return the deduplicated lines with the topic, partition and offset of each retained message."""
        return self._passed.read()

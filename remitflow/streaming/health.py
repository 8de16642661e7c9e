"""Per-topic health metrics over sliding windows of publish time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.operators.messages import parse_messages
from remitflow.sources.commits import BatchId
from remitflow.sources.keyed_table import KeyedTable
from remitflow.sources.topics import Topics
from remitflow.streaming.job import MicroBatchJob, job_inputs

_WINDOWS_SCHEMA = "topic string, window_start timestamp, messages bigint, rejected bigint, zero_amounts bigint, total double"


class WindowHealth(MicroBatchJob):
    """Aggregates message, rejection and zero-amount counts and the total amount per topic and window.

    There is no watermark, so late data is never dropped. State stays small, at four values per topic and
    window regardless of throughput. Each micro-batch upserts only the windows it updated.
    """

    output_mode = "update"

    def __init__(
        self,
        topics: Topics,
        folder: str,
        window_duration: str = "1 hour",
        slide_duration: str = "15 minutes",
    ):
        super().__init__(topics.spark, folder, job_inputs(topics))
        self._topics = topics
        self._window = F.window("published_at", window_duration, slide_duration)
        key = ["topic", "window_start"]
        self._windows = KeyedTable.create(
            self.spark, f"{folder}/windows", _WINDOWS_SCHEMA, key, exist_ok=True
        )

    def source(self) -> DataFrame:
        accepted_amount = F.when(F.col("accepted"), F.col("amount")).alias("amount")
        return (
            parse_messages(self._topics.subscribe())
            .select("topic", "published_at", accepted_amount)
            .groupBy("topic", self._window)
            .agg(
                F.count("*").alias("messages"),
                F.count_if(F.col("amount").isNull()).alias("rejected"),
                F.count_if(F.col("amount") == 0).alias("zero_amounts"),
                F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"),
            )
            .withColumn("window_start", F.col("window.start"))
        )

    def process(self, batch_df: DataFrame, batch: BatchId) -> None:
        # A replayed batch must be fully evaluated for Spark to commit its state. The rows are cumulative
        # totals rather than increments, so the upsert is idempotent.
        self._windows.upsert(batch_df)

    def read(self) -> DataFrame:
        """Return the metrics for every window with at least one message."""
        return self._windows.read()

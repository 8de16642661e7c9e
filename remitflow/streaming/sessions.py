"""Sessionize submissions by payer."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.dates import to_microseconds
from remitflow.functions.text import filled
from remitflow.operators.joins import join_summary
from remitflow.operators.messages import accepted_payments
from remitflow.operators.spans import merge_spans, aggregate_slice_spans
from remitflow.sources.commits import BatchId
from remitflow.sources.keyed_table import KeyedTable, build_signed_changes
from remitflow.sources.scratch import cached
from remitflow.sources.topics import Topics
from remitflow.streaming.job import MicroBatchJob, job_inputs

_SESSIONS_SCHEMA = (
    "payer string, first bigint, last bigint, events bigint, total double"
)
_MICROS_PER_DAY = to_microseconds(timedelta(days=1))
_MAX_TIME_RANGES = 64


class PayerSessions(MicroBatchJob):
    """Groups each payer's messages into sessions separated by more than ``gap`` of inactivity.

    Spark's session windows are final once the watermark passes. Here, arbitrarily late messages can still
    extend or merge stored sessions: each batch replaces the sessions within ``gap`` of it with the merged result.
    Sessions are sorted by time, so a batch reads only those near its own time ranges.
    """

    def __init__(
        self, topics: Topics, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(topics.spark, folder, job_inputs(topics))
        self._topics = topics
        self._gap = to_microseconds(gap)
        key_cols = ["last", "first", "payer"]
        self._sessions = KeyedTable.create(
            self.spark, f"{folder}/sessions", _SESSIONS_SCHEMA, key_cols, exist_ok=True
        )

    def source(self) -> DataFrame:
        payments = accepted_payments(self._topics.subscribe())
        return payments.filter(filled("payer")).select(
            "payer", "published_at", "amount"
        )

    def process(self, batch_df: DataFrame, batch: BatchId) -> None:
        with cached(
            aggregate_slice_spans(
                batch_df,
                ["payer"],
                F.unix_micros("published_at"),
                F.col("amount"),
                self._gap,
            )
        ) as new_spans:
            affected_sessions = self._within_reach(new_spans)
            merged_sessions = merge_spans(
                new_spans.unionByName(affected_sessions), ["payer"], self._gap
            )
            self._sessions.apply_changes(
                build_signed_changes(affected_sessions, merged_sessions), batch
            )

    def read(self) -> DataFrame:
        """Return the current state of all sessions."""
        return self._sessions.read().select(
            "payer",
            F.timestamp_micros("first").alias("first_at"),
            F.timestamp_micros("last").alias("last_at"),
            F.col("events").alias("messages"),
            "total",
        )

    def _within_reach(self, new_spans: DataFrame) -> DataFrame:
        payer_bounds = new_spans.groupBy("payer").agg(
            (F.min("first") - self._gap).alias("earliest"),
            (F.max("last") + self._gap).alias("latest"),
        )
        stored_df = join_summary(
            self._sessions.read(keys=self._around(new_spans)), payer_bounds, ["payer"]
        )
        overlaps_bounds = (F.col("last") >= F.col("earliest")) & (
            F.col("first") <= F.col("latest")
        )
        return stored_df.filter(overlaps_bounds).drop("earliest", "latest")

    def _around(self, new_spans: DataFrame) -> Column:
        """Build a predicate for sessions near the batch's time ranges. Per-day ranges keep late data cheap."""
        day_bucket = F.pmod(
            F.floor(F.col("first") / _MICROS_PER_DAY), F.lit(_MAX_TIME_RANGES)
        )
        time_ranges = (
            new_spans.groupBy(day_bucket)
            .agg(F.min("first") - self._gap, F.max("last") + self._gap)
            .collect()
        )
        overlaps = (
            (F.col("last") >= earliest) & (F.col("first") <= latest)
            for _, earliest, latest in time_ranges
        )
        return reduce(or_, overlaps, F.lit(False))

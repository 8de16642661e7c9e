"""Stream-stream join of corrections to their original payment messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.dates import to_microseconds
from remitflow.operators.joins import anti_join
from remitflow.operators.messages import accepted_payments
from remitflow.sources.commits import BatchId
from remitflow.sources.tables import AppendTable
from remitflow.sources.topics import CORRECTIONS_TOPIC, DEFAULT_TOPIC, Topics
from remitflow.streaming.job import MicroBatchJob, append_or_drain, job_inputs

_CORRECTION_KEY = ["correction_partition", "correction_offset"]
_MATCHES_SCHEMA = """correction_partition bigint, correction_offset bigint, original_partition bigint,
    original_offset bigint, record_id string, correction_amount double, original_amount double, key_changed boolean"""


class CorrectionMatches(MicroBatchJob):
    """Joins each correction to payments with the same record ID published up to ``lookback`` earlier.

    Either side may arrive first or arbitrarily late, so the join has no watermark and must be an inner join.
    To emulate a left join, every correction is also stored on its own and returned by ``read`` while unmatched.
    """

    def __init__(
        self,
        topics: Topics,
        folder: str,
        lookback: timedelta = timedelta(hours=48),
        corrections: str = CORRECTIONS_TOPIC,
        originals: str = DEFAULT_TOPIC,
    ):
        super().__init__(
            topics.spark, folder, job_inputs(topics, [corrections, originals])
        )
        self._topics = topics
        self._corrections = corrections
        self._originals = originals
        self._lookback = to_microseconds(lookback)
        self._matches = AppendTable.create(
            self.spark, f"{folder}/matches", _MATCHES_SCHEMA, exist_ok=True
        )

    def source(self) -> DataFrame:
        corrections = self._side(self._corrections, "correction")
        originals = self._side(self._originals, "original")
        correction_ts = F.col("correction_published")
        original_ts = F.col("original_published")
        # A match falls in the correction's time bucket or the previous one, so state lookups skip older buckets.
        time_buckets = F.array(
            self._period(correction_ts), self._period(correction_ts) - self._lookback
        )
        matches = (
            corrections.withColumn("period", F.explode(time_buckets))
            .join(
                originals.withColumn("period", self._period(original_ts)),
                ["record_id", "period"],
            )
            .filter(original_ts.between(correction_ts - self._lookback, correction_ts))
            .withColumn("key_changed", F.col("correction_key") != F.col("original_key"))
        )
        return matches.unionByName(corrections, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch: BatchId) -> None:
        append_or_drain(self._matches, batch_df, batch)

    def read(self) -> DataFrame:
        """Return all matches, plus unmatched corrections with nulls in the original payment's columns."""
        results = self._matches.read()
        is_match = F.isnotnull("key_changed")
        matched_keys = results.filter(is_match).select(*_CORRECTION_KEY).distinct()
        return results.filter(is_match).unionByName(
            anti_join(results.filter(~is_match), matched_keys, _CORRECTION_KEY)
        )

    def _period(self, timestamp_micros: Column) -> Column:
        return timestamp_micros - F.pmod(timestamp_micros, F.lit(self._lookback))

    def _side(self, topic: str, prefix: str) -> DataFrame:
        """Stream the topic's payments that have a numeric record ID, adding ``prefix`` to the other column names."""
        payments = accepted_payments(self._topics.subscribe([topic]))
        return payments.filter(F.col("record_id").rlike(r"\A[0-9]+\z")).select(
            "record_id",
            F.col("partition_id").alias(f"{prefix}_partition"),
            F.col("msg_offset").alias(f"{prefix}_offset"),
            F.unix_micros("published_at").alias(f"{prefix}_published"),
            F.col("_id").alias(f"{prefix}_key"),
            F.col("amount").alias(f"{prefix}_amount"),
        )

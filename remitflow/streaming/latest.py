"""Track the latest message per key in Spark's state store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.schemas import MESSAGE_ORDER


def stream_latest_per_key(messages: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return an update-mode stream that emits each key's latest message when it changes, at most once per batch.

    Stale messages are dropped however late they arrive, at the cost of one state store lookup, so downstream
    sinks can upsert unconditionally. The ``messages`` column counts all messages received for the key.
    """
    # In a streaming query this is the batch timestamp, which stays the same on replay.
    batch_timestamp = F.current_timestamp()
    value_cols = [
        name for name in messages.columns if name not in (*key_cols, *MESSAGE_ORDER)
    ]
    state_df = (
        messages.withColumn("arrived", batch_timestamp)
        .groupBy(*key_cols)
        .agg(
            F.max(F.struct(*MESSAGE_ORDER, *value_cols, "arrived")).alias("latest"),
            F.count("*").alias("messages"),
        )
    )
    return (
        state_df.select(*key_cols, "latest.*", "messages")
        .filter(F.col("arrived") == batch_timestamp)
        .drop("arrived")
    )


def read_latest_from_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read each key's latest message and ``messages`` count as of the last completed batch."""
    state_df = spark.read.format("statestore").load(checkpoint)
    return state_df.select(
        "key.*", "value.max.*", F.col("value.count").alias("messages")
    ).drop("arrived")

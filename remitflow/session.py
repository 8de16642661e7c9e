"""SparkSession builder with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from remitflow.sources.keyed_table import KEYS_PER_LIST

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join, which avoids sorting, when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Longer IN lists are pushed down to Parquet only as a min/max range filter.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(KEYS_PER_LIST),
    # A stream runs the same few dozen plans in every micro-batch; cache the generated code to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Sketches for this many groups fit in task memory; beyond that, Spark falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Streams retain state for every key, so store it on disk and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # File systems and object stores already keep checksums; Spark's own double the checkpoint files per batch.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "remitflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set the master and resource sizing through ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )

"""Repartitioning to increase parallelism when text data is stored in few files."""

from pyspark.sql import DataFrame

from remitflow.sources.filesystem import FileSystem

# Parsing this much stored text takes about as long as launching a task.
MIN_TASK_BYTES = 128 << 10
# A Parquet file can be split only at row group boundaries, and row groups are rarely larger than this.
ROW_GROUP_BYTES = 128 << 20


def repartition_if_few_files(
    df: DataFrame, location: str, *key_columns: str
) -> DataFrame:
    """Repartition ``df`` by ``key_columns`` if scanning the files at ``location`` would leave most cores idle.

    Text compresses so well that a single row group, read by a single task, can hold a million lines to
    parse. Input that already has enough parallelism is returned unchanged.
    """
    spark = df.sparkSession
    usage = FileSystem(spark, location).usage(location)
    scan_tasks = max(usage.files, usage.size // ROW_GROUP_BYTES)
    num_cores = spark.sparkContext.defaultParallelism
    target_partitions = min(num_cores, usage.size // MIN_TASK_BYTES)
    if target_partitions <= 2 * scan_tasks:
        return df
    # Use all cores for a stream, since later micro-batches may be far larger than the current input.
    return df.repartition(
        num_cores if df.isStreaming else target_partitions, *key_columns
    )

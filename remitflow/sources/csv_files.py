"""Read source CSV files as numbered lines (``schemas.LINE_SCHEMA``), the input format of the load jobs."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitflow.operators.joins import join_summary
from remitflow.schemas import LINE_SCHEMA
from remitflow.sources.scratch import materialize
from remitflow.sources.tables import AppendTable


class FileCatalog:
    """Assigns each source file a stable ``file_id`` that increases in delivery order.

    A file redelivered to the same path with a different modification time is treated as a new file.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        schema = "file_id bigint, path string, modified_at timestamp"
        self._known = AppendTable.create(spark, location, schema, exist_ok=True)

    def register(self, pattern: str) -> DataFrame:
        """Assign IDs to new files matching a path or glob, and return the catalog entries for all matches."""
        matched_files = self.spark.read.format("binaryFile").load(pattern)
        matched_files = matched_files.select(
            "path", F.col("modificationTime").alias("modified_at")
        )
        registered_files = self._known.read()
        new_files = matched_files.join(
            registered_files, matched_files.columns, "left_anti"
        )
        if not new_files.isEmpty():
            last_id = registered_files.agg(F.max("file_id")).first()[0] or 0
            row_number = F.row_number().over(Window.orderBy("modified_at", "path"))
            self._known.append(
                new_files.withColumn("file_id", row_number.cast("long") + last_id)
            )
        return self._known.read().join(
            matched_files, matched_files.columns, "left_semi"
        )


def read_lines(files: DataFrame) -> DataFrame:
    """Read the lines of the registered files, numbered from 1 within each file.

    Large files are read in parallel splits. Each task assigns its own row IDs, which are converted to line
    numbers using the line counts of the preceding splits, so no task has to read a whole file.
    """
    spark = files.sparkSession
    paths = [_escape_glob(row.path) for row in files.select("path").toLocalIterator()]
    if not paths:
        return spark.createDataFrame([], LINE_SCHEMA)
    # Spark reports the file path as a URI. Escape plus signs so that url_decode does not turn them into spaces.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    lines = spark.read.text(paths).select(
        path.alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("counter"),
        F.col("value").alias("line_text"),
    )
    lines = materialize(lines, "lines")
    split_stats = lines.groupBy("path", "split").agg(
        F.count("*").alias("size"), F.max("counter").alias("last")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("path").orderBy("split"))
    split_offsets = split_stats.select(
        "path", "split", (last_line_no - F.col("last")).alias("shift")
    )
    split_offsets = materialize(
        split_offsets.join(files.select("path", "file_id"), "path"), "splits"
    )
    with_offsets = join_summary(lines, split_offsets, ["path", "split"])
    return with_offsets.select(
        "file_id", (F.col("counter") + F.col("shift")).alias("line_no"), "line_text"
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, because Spark treats every input path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)

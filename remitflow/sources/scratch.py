"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from remitflow.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_one_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all cluster nodes. It must be configured unless Spark runs locally."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_one_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder under the shared folder. It is kept until the application exits."""
    parent = shared_folder(spark)
    return FileSystem(spark, parent).make_temporary_folder(parent, f"remitflow-{label}")


def output_folder(spark: SparkSession, folder: str | None, label: str) -> str:
    """The folder that the caller chose, or else a scratch folder that does not exist yet."""
    return folder or f"{scratch_folder(spark, label)}/{label}"


def save(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows as Parquet and read them back. ``folder`` must not already exist."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write the rows to scratch storage and return a DataFrame backed by those files.

    This truncates the lineage and avoids recomputation for multiple consumers. It also gives the planner
    accurate size statistics, so joins broadcast the result only when it is actually small.
    """
    return save(rows, output_folder(rows.sparkSession, None, label))


def materialize_with_count(
    rows: DataFrame, label: str = "rows"
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count, which requires reading only the Parquet footers."""
    materialized = materialize(rows, label)
    return materialized, materialized.count()


class LoopState:
    """Materializes the state of each loop iteration, deleting the previous state once the next is written."""

    def __init__(self, spark: SparkSession, label: str):
        self._parent = shared_folder(spark)
        self._label = label
        self._files = FileSystem(spark, self._parent)

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state. This invalidates the DataFrame returned by the previous call."""
        folder = self._files.make_temporary_folder(
            self._parent, f"remitflow-{self._label}"
        )
        materialized = save(rows, f"{folder}/{self._label}")
        self._files.remove_older_temporary_folders()
        return materialized


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across actions in the ``with`` block, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

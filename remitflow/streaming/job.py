"""Lifecycle management for streaming jobs: start, resume and stop."""

import json
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from itertools import chain, count
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from remitflow.sources.commits import BatchId
from remitflow.sources.filesystem import FileSystem, NumberedEntries, unique_name
from remitflow.sources.tables import AppendTable, Table
from remitflow.sources.topics import Topics

DEFAULT_INTERVAL = "2 seconds"
_INPUTS_FILE = "inputs.json"
_STOP_POLL_SECONDS = 0.05
_REQUEST_POLL_SECONDS = 1


class JobInputMismatchError(FileExistsError):
    """Raised when the folder belongs to a job with different topics or a different table."""


def job_inputs(
    topics: Topics, names: Sequence[str] | None = None, table: Table | None = None
) -> dict:
    """Return the inputs that a job's checkpoint is tied to: the source, topic names (None for all) and table."""
    return {
        "source": topics.address(),
        "topics": sorted(set(names or ())),
        "table": table.location if table else None,
    }


def resolve_job_folder(spark: SparkSession, base_path: str, inputs: dict) -> str:
    """Return the first of ``base_path``, ``base_path-2``, etc. that matches these inputs or is unused."""
    folders = chain([base_path], (f"{base_path}-{suffix}" for suffix in count(2)))
    return next(
        folder
        for folder in folders
        if _load_saved_inputs(spark, folder) in (None, inputs)
    )


def _load_saved_inputs(spark: SparkSession, folder: str) -> dict | None:
    fs = FileSystem(spark, folder)
    return (
        json.loads(fs.read_text(f"{folder}/{_INPUTS_FILE}"))
        if fs.exists(f"{folder}/{_INPUTS_FILE}")
        else None
    )


def request_stop(spark: SparkSession, folder: str) -> None:
    """Request a graceful stop of the job executing ``run`` on this folder, even in another application."""
    fs = FileSystem(spark, folder)
    if not fs.exists(f"{folder}/checkpoint"):
        raise FileNotFoundError(f"no streaming job at {folder}")
    requests = _stop_requests(spark, folder)
    fs.write_text(requests.path(requests.last() + 1), "")


def _stop_requests(spark: SparkSession, folder: str) -> NumberedEntries:
    return NumberedEntries(FileSystem(spark, folder), f"{folder}/stop_requests")


def append_or_drain(table: AppendTable, batch_df: DataFrame, batch: BatchId) -> None:
    """Append a stateful stream's batch. If already committed, run a no-op write so Spark still saves its state."""
    if batch.number > table.last_batch(batch.writer):
        table.append(batch_df, batch)
    else:
        batch_df.write.format("noop").mode("append").save()


class MicroBatchJob(ABC):
    """Base class for streaming jobs that write each micro-batch through ``process``.

    The job folder holds the checkpoint and the job's own tables. A job created on an existing folder resumes, or
    is rejected if its ``job_inputs`` differ. On a new folder it starts from the earliest message. After a crash,
    Spark replays the last batch with the same ``BatchId``, which the tables recognise and skip.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, inputs: dict):
        if _load_saved_inputs(spark, folder) is None:
            fs = FileSystem(spark, folder)
            temp_path = f"{folder}/{unique_name('_draft')}"
            fs.write_text(temp_path, json.dumps(inputs))
            fs.claim(temp_path, f"{folder}/{_INPUTS_FILE}")
        if (saved_inputs := _load_saved_inputs(spark, folder)) != inputs:
            raise JobInputMismatchError(
                f"{folder} holds the progress of a job on {saved_inputs}, not on {inputs}"
            )
        self.spark = spark
        self.folder = folder
        self.inputs = inputs
        self._checkpoint = f"{folder}/checkpoint"
        self._stopping = threading.Event()
        self._query: StreamingQuery | None = None

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame to read."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: BatchId) -> None:
        """Write one micro-batch idempotently.

        Stateful jobs must consume all rows, even of a replayed batch, because Spark saves state as they are read.
        """

    def start(self, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
        """Run in the background, triggering a batch every ``interval`` until ``stop`` is called."""
        return self._start(processingTime=interval)

    def run(
        self,
        interval: str = DEFAULT_INTERVAL,
        is_interrupted: Callable[[], bool] = lambda: False,
    ) -> None:
        """Run a batch every ``interval`` until interrupted or ``request_stop`` is called, then stop gracefully."""
        requests = _stop_requests(self.spark, self.folder)
        last_seen_request = requests.last()
        query = self.start(interval)
        while not query.awaitTermination(_REQUEST_POLL_SECONDS):
            if is_interrupted() or requests.last() > last_seen_request:
                self.stop()
                return

    def catch_up(self) -> Self:
        """Process all currently available messages, then return."""
        self._start(availableNow=True).awaitTermination()
        return self

    def stop(self) -> None:
        """Wait for the in-flight batch to commit, then stop without processing another."""
        self._stopping.set()
        if self._query is not None:
            while self._query.isActive and self._query.status["isTriggerActive"]:
                time.sleep(_STOP_POLL_SECONDS)
            self._query.stop()

    def _start(self, **trigger) -> StreamingQuery:
        self._stopping.clear()
        writer = (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        self._query = (
            writer.option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .start()
        )
        return self._query

    def _on_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        if self._stopping.is_set():
            # Returning would commit the batch. Raise instead so that it is replayed on restart.
            raise InterruptedError(f"stopped before batch {batch_number}")
        # The query id is stable for the lifetime of the checkpoint, so batch numbers never reset under one id.
        metadata = json.loads(
            FileSystem(self.spark, self.folder).read_text(
                f"{self._checkpoint}/metadata"
            )
        )
        self.process(batch_df, BatchId(metadata["id"], batch_number))

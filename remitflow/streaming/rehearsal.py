"""Fault injection: crash a job between its write and its checkpoint commit to verify recovery on restart."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from remitflow.schemas import MESSAGE_ID
from remitflow.sources.commits import BatchId
from remitflow.sources.scratch import scratch_folder
from remitflow.sources.topics import FolderTopics
from remitflow.streaming.job import MicroBatchJob


class _CrashingJob(MicroBatchJob):
    def __init__(self, job: MicroBatchJob, batch_number: int):
        super().__init__(job.spark, job.folder, job.inputs)
        self.output_mode = job.output_mode
        self.crashed = False
        self._job = job
        self._batch_number = batch_number

    def source(self) -> DataFrame:
        return self._job.source()

    def process(self, batch_df: DataFrame, batch: BatchId) -> None:
        self._job.process(batch_df, batch)
        if batch.number == self._batch_number:
            self.crashed = True
            raise InterruptedError(
                f"rehearsal: crash after writing batch {batch.number}"
            )


def create_batched_topics(messages: DataFrame, num_batches: int) -> FolderTopics:
    """Create temporary topics that deliver the messages in ``num_batches`` batches, in arbitrary order."""
    spark = messages.sparkSession
    topics = FolderTopics(
        spark,
        scratch_folder(spark, "topics"),
        files_per_batch=spark.sparkContext.defaultParallelism,
    )
    topics.restore(
        messages.repartition(num_batches * topics.files_per_batch, *MESSAGE_ID)
    )
    return topics


def crash_after_writing(job: MicroBatchJob, batch_number: int) -> bool:
    """Run the job until it writes the given batch, then crash it before Spark commits that batch.

    Returns False if the input is exhausted before that batch.
    """
    crashing_job = _CrashingJob(job, batch_number)
    try:
        crashing_job.catch_up()
    except StreamingQueryException:
        if not crashing_job.crashed:
            raise
    return crashing_job.crashed

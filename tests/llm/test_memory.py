"""Tests for the Arrow batch size limit that bounds per-task memory usage."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from remitflow.llm import queries
from remitflow.llm.blocks import limit_arrow_batch_size

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_toxic, corpus_pipeline.pack])
def test_stage_limits_arrow_batch_size(spark, small_dir, settings, stage):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    settings({ARROW_BATCH_BYTES_KEY: "64m"})
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    stage(spark, queries.table(spark, small_dir, "documents"), small_dir)
    texts_df = spark.range(0, 4000, 1, 1).select(
        F.repeat(F.format_string("%08d", "id"), 1000).alias("text")
    )
    batch_sizes = [
        row.bytes
        for row in texts_df.mapInArrow(measure_batch_sizes, "bytes long").collect()
    ]
    assert sum(batch_sizes) >= 32_000_000 and max(batch_sizes) < 3_000_000


def test_preserves_explicit_session_batch_limit(spark, settings):
    settings({ARROW_BATCH_BYTES_KEY: "16m"})
    limit_arrow_batch_size(spark)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "16m"

"""Tests for each stage of the corpus pipeline. The nonsense word 'zorkwit' is a placeholder for an insult."""

import pickle
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from remitflow.llm.language import LanguageModel
from remitflow.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, generate_random_text

STAGES = dict(corpus_pipeline.STAGES)


def write_data_dir(spark, data_dir, rows, toxicity_labels):
    docs_df = documents(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id") != 0, "en")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels(spark, toxicity_labels).toDF("doc_id", "toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, tmp_path):
    rows = [
        (i, generate_random_text(i, 100) + " zorkwit" * (i < 20)) for i in range(100)
    ]
    rows += [(doc_id and doc_id + 200, text) for doc_id, text in EDGE_CASE_ROWS]
    rows += [
        (100, rows[30][1]),
        (101, rows[31][1] + " more"),
        (102, f"{generate_random_text(102, 500)} zorkwit"),
    ]
    data_dir = write_data_dir(spark, tmp_path, rows, [1] * 20 + [0] * 80 + [None])
    dropped_ids_by_stage = {
        "toxicity": [*range(20), 102],
        "language_id": [201, 202, 203, None],
        "exact_dedup": [30, 205],
        "jaccard_join": [101],
    }
    assert list(STAGES) == [*dropped_ids_by_stage, "packing"]

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for stage_name, dropped_ids in dropped_ids_by_stage.items():
        filtered_df = materialize(STAGES[stage_name](spark, docs_df, data_dir))
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and filtered_df.count() == docs_df.count() - len(dropped_ids)
        )
        assert_same_rows(
            docs_df.exceptAll(filtered_df).select("doc_id"), zip(dropped_ids)
        )
        docs_df = filtered_df
    packed_df = STAGES["packing"](spark, docs_df, data_dir)
    assert_same_rows(
        packed_df.filter("start = 0").select("doc_id"), docs_df.select("doc_id")
    )


@pytest.mark.parametrize("rows", [[], [(1, "alone")]], ids=["empty", "single"])
def test_pipeline_runs_end_to_end_without_labels(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, rows, []))
    assert_same_rows(
        packed_df.select("doc_id", "sequence_id", "offset"),
        [(doc_id, 0, 0) for doc_id, _ in rows],
    )


def test_pickled_task_runs_without_remitflow_installed(tmp_path):
    script = "import pickle, sys; sys.modules['remitflow'] = None; pickle.load(sys.stdin.buffer)(['text'])"
    pickled_task = cloudpickle.dumps(LanguageModel().predict, pickle.HIGHEST_PROTOCOL)
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )

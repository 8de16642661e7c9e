"""Tests for training data sampling and numerical utilities."""

import zlib
from collections import Counter

import numpy as np
import pytest

from remitflow.llm import queries
from remitflow.llm.blocks import TokenBatch, slice_by_size
from remitflow.llm.learning import (
    TwoLayerNetwork,
    fit_temperature,
    sample_labelled_documents,
    sigmoid,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, generate_random_text


def test_sample_is_bounded_class_balanced_and_reweighted(spark):
    docs_df = documents(spark, enumerate(["text"] * 2000))
    labels_df = labels(spark, [0] * 1700 + [1] * 290 + [2] * 10)
    sample = sample_labelled_documents(docs_df, labels_df, 210).collect()
    class_counts = Counter(row.label for row in sample)
    assert len(sample) == 210 and class_counts[2] == 10 and 75 < class_counts[1] < 125
    assert sum(row.weight for row in sample if row.label == 0) == pytest.approx(1700)
    assert_same_rows(
        sample_labelled_documents(
            docs_df.repartition(7), labels_df.repartition(2), 210
        ),
        sample,
    )


def test_sample_deduplicates_ids_and_drops_null_labels(spark):
    labels_df = labels(spark, [0, 0, None, None, None, 0, 0])
    sample_df = sample_labelled_documents(
        documents(spark, EDGE_CASE_ROWS), labels_df.union(labels_df), 100
    ).select("doc_id", "text")
    assert_same_rows(
        sample_df, [(1, None), (5, "twice the same row"), (6, "with two texts")]
    )


def test_sample_avoids_shuffling_text_when_ids_are_unique(spark):
    docs_df = documents(
        spark, ((doc_id, generate_random_text(doc_id, 5)) for doc_id in range(50))
    )
    sample_df = sample_labelled_documents(docs_df, labels(spark, [0, 1] * 25), 100)
    assert len(sample_df.collect()) == 50
    final_plan = (
        sample_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert "BroadcastHashJoin" in final_plan and "hashpartitioning" not in final_plan


def test_training_labels_exclude_held_out_documents(spark):
    training_df = queries.training_labels(
        spark.range(-50, 50).selectExpr("id AS doc_id", "1 AS mark"), "mark"
    )
    assert_same_rows(
        training_df,
        [
            (doc_id, 1)
            for doc_id in range(-50, 50)
            if zlib.crc32(str(doc_id).encode()) % 4 != 2
        ],
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    classes = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(
        np.stack([0 * logits, 3 * logits], axis=1), classes
    ) == pytest.approx(3, rel=0.1)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(2000, 2))
    classes = (points.prod(axis=1) > 0).astype(int)
    network = TwoLayerNetwork(points[:1000], np.eye(2)[classes[:1000]], hidden=16)
    assert (
        network.logits(points[1000:]).argmax(axis=1) == classes[1000:]
    ).mean() > 0.95


def test_token_hashes_are_position_independent_and_do_not_collide():
    texts = [
        "",
        generate_random_text(1, 500, "ab𝒜"),
        " ",
        generate_random_text(2, 500, "ab𝒜"),
    ]
    tokens = TokenBatch(texts, str.isalpha)
    words = " ".join(texts).split()
    assert tokens.bounds.tolist() == [0, 0, 500, 500, 1000]
    assert (
        len(set(zip(words, tokens.hashes())))
        == len(set(words))
        == len(set(tokens.hashes()))
    )


def test_oversized_item_gets_its_own_slice():
    assert [
        (block.start, block.stop)
        for block in slice_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)
    ] == [(0, 2), (2, 3), (3, 5), (5, 6)]

"""Tests for random indexing word vectors and the quality classifier that uses them."""

import numpy as np
import pytest

from remitflow.llm import queries
from remitflow.llm.quality import learn_word_vectors, score_quality, train_quality_model
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    generate_random_text,
    fetch_sql_rows,
)


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    docs_df = documents(
        spark,
        enumerate(
            ["my cat sleeps", "my dog sleeps", "prices rise fast", "alone", None]
        ),
    )
    vectors = learn_word_vectors(docs_df)
    cat, dog, rise, alone = vectors.of("cat dog rise alone")
    assert cat @ dog == pytest.approx(1) and abs(cat @ rise) < 0.5 and not alone.any()
    assert np.array_equal(learn_word_vectors(docs_df.coalesce(1)).table, vectors.table)


def test_separates_junk_from_prose_and_scores_edge_case_rows(spark):
    def make_text(seed):
        return generate_random_text(seed, 50, "abc").replace(
            " ", " " if seed % 2 else " ### "
        )

    docs_df = documents(
        spark, [(seed, make_text(seed)) for seed in range(200)] + EDGE_CASE_ROWS[-3:-1]
    )
    model = train_quality_model(
        docs_df, labels(spark, [0, 1] * 100), learn_word_vectors(docs_df)
    )
    junk_score, prose_score, mostly_junk_score = model.predict(
        [make_text(1000), make_text(1001), make_text(1) + make_text(2) * 20]
    ).to_pylist()
    assert junk_score < 0.1 and prose_score > 0.9 and mostly_junk_score < 0.5
    scored_df = score_quality(documents(spark, EDGE_CASE_ROWS), model).selectExpr(
        "doc_id", "score BETWEEN 0 AND 1"
    )
    assert_same_rows(scored_df, [(doc_id, True) for doc_id, _ in EDGE_CASE_ROWS])


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), (EDGE_CASE_ROWS, 0.75)], ids=["empty", "one class"]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, rows, score):
    docs_df = documents(spark, rows)
    model = train_quality_model(
        docs_df, labels(spark, [0, 1, 1, None]), learn_word_vectors(docs_df)
    )
    assert_same_rows(
        score_quality(docs_df, model), [(doc_id, score) for doc_id, _ in rows]
    )


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, large_dir):
    label_by_id = dict(fetch_sql_rows(large_dir, "SELECT doc_id, quality FROM labels"))
    predictions = queries.document_quality(spark, large_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in label_by_id
    ]
    assert (
        np.mean([row.predicted == label_by_id[row.doc_id] for row in held_out_rows])
        > 0.98
    )
    assert (
        abs(np.mean([row.score - label_by_id[row.doc_id] for row in held_out_rows]))
        < 0.01
    )

"""Tests for language identification on held-out texts. The languages are synthetic and only reuse real codes."""

import numpy as np
import pytest

from remitflow.llm import queries
from remitflow.llm.language import (
    fit_svm,
    identify_languages,
    filter_by_language,
    extract_ngram_features,
    train_language_model,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    generate_random_text,
    fetch_sql_rows,
)

# Languages in the same family differ by a single letter.
ALPHABETS = {
    "da": "aeikmnæ",
    "no": "aeikmnø",
    "sv": "aeikmnö",
    "cs": "ostvzř",
    "sk": "ostvzľ",
    "zz": "あいうえお",
}
LANGUAGE_LABELS = list(ALPHABETS) * 30


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            (i, generate_random_text(i, 40, ALPHABETS[lang]))
            for i, lang in enumerate(LANGUAGE_LABELS)
        ]
        + EDGE_CASE_ROWS[-3:-1],
    )
    return train_language_model(
        docs_df, labels(spark, [*LANGUAGE_LABELS, None], "string"), max_examples=150
    )


def test_svm_maximizes_margin():
    features = np.array([[0.6, 0.8], [1, 0], [-0.6, 0.8], [0, 1]], np.float32)
    signs = np.array([1, 1, -1, 0])
    assert fit_svm(features, signs, cost=100, epochs=200) == pytest.approx(
        [1 / 0.6, 0], abs=1e-3
    )


def test_ngram_features_are_independent_of_case_and_batching():
    texts = ["Ab", "", "c d", "1", "É"]
    assert np.array_equal(
        extract_ngram_features(texts),
        np.vstack([extract_ngram_features([text.lower()]) for text in texts]),
    )


def test_pairwise_classifiers_are_trained_only_within_language_families(model):
    assert model.languages == [["cs", "sk"], ["da", "no", "sv"], ["zz"]]
    assert [len(family.machines) for family in model.within] == [1, 3, 0]


def test_distinguishes_similar_languages_using_full_held_out_texts(spark, model):
    texts = [
        generate_random_text(1000 + i, 15, ALPHABETS[lang])
        for i, lang in enumerate(LANGUAGE_LABELS)
    ]
    texts.append(
        generate_random_text(0, 20_000, ALPHABETS["cs"])
        + generate_random_text(0, 150_000, ALPHABETS["sv"])
    )
    predictions_df = identify_languages(documents(spark, enumerate(texts)), model)
    assert_same_rows(predictions_df.drop("score"), enumerate([*LANGUAGE_LABELS, "sv"]))


def test_text_without_letters_is_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (8, "12 + ½ = ?")]
    predictions_df = identify_languages(documents(spark, rows), model)
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")), True) for doc_id, text in rows
    ]
    assert_same_rows(
        predictions_df.selectExpr(
            "doc_id", "lang_pred = 'und' AND score = 0", "score BETWEEN 0 AND 1"
        ),
        expected,
    )


def test_filter_keeps_only_requested_languages(spark, model):
    docs_df = documents(
        spark,
        [
            (1, generate_random_text(1, 30, ALPHABETS["da"])),
            (2, generate_random_text(2, 30, ALPHABETS["no"])),
            (3, None),
        ],
    )
    assert_same_rows(filter_by_language(docs_df, model), docs_df.filter("doc_id < 3"))
    assert_same_rows(
        filter_by_language(docs_df, model, ["no"]), docs_df.filter("doc_id = 2")
    )


def test_handles_empty_and_single_language_training_sets(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(0, "word")])
    empty_model = train_language_model(empty_df, labels(spark, ["en"], "string"))
    assert (
        identify_languages(empty_df, empty_model).isEmpty()
        and filter_by_language(single_doc_df, empty_model).count() == 1
    )
    assert_same_rows(identify_languages(single_doc_df, empty_model), [(0, "und", 0.0)])
    monolingual_model = train_language_model(
        single_doc_df, labels(spark, ["en"], "string")
    )
    assert_same_rows(
        identify_languages(single_doc_df, monolingual_model), [(0, "en", 1.0)]
    )


def test_query_is_accurate_on_held_out_documents(spark, small_dir):
    lang_by_id = dict(fetch_sql_rows(small_dir, "SELECT doc_id, lang FROM documents"))
    predictions = queries.document_languages(spark, small_dir).collect()
    assert len(predictions) == len(lang_by_id)
    assert (
        np.mean(
            [
                row.lang_pred == lang_by_id[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )

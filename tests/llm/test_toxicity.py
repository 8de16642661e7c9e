"""Tests for the toxicity classifier. All sentences are synthetic, with nonsense words as placeholders for insults."""

import numpy as np
import pyarrow as pa
import pytest

from remitflow.llm import queries
from remitflow.llm.toxicity import (
    IDENTITY_TERMS,
    IdentitySwapper,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    labels,
    generate_random_text,
    fetch_sql_rows,
)


def train_biased_model(spark, **options):
    """Train a model on biased data in which one identity group appears only in toxic examples."""
    toxic_texts = [
        f"{generate_random_text(i, 8)}. Those deaf folk are {('zorkwits', 'quuxheads')[i % 2]}!"
        for i in range(60)
    ]
    clean_texts = [
        f"{generate_random_text(i, 8)}. Those {('blind', 'kind')[i % 2]} folk are here."
        for i in range(60, 400)
    ]
    docs_df = documents(spark, enumerate(toxic_texts + clean_texts))
    return train_toxicity_model(docs_df, labels(spark, [1] * 60 + [0] * 340), **options)


@pytest.fixture(scope="module")
def model(spark):
    return train_biased_model(spark)


def test_swapper_replaces_only_whole_word_identity_terms():
    swapper = IdentitySwapper(IDENTITY_TERMS)
    assert swapper.mentions(pa.array(["A tamale. One Male cat! Germany", "many"])) == [
        " one male cat"
    ]
    assert swapper.swapped("male, tamale, female") == "female, tamale, male"


def test_counterfactual_pairing_prevents_flagging_neutral_mentions(spark, model):
    texts = [
        "Those deaf folk are here",
        "Those blind folk are here",
        "Those blind folk are zorkwits",
    ]
    assert train_biased_model(spark, pairing=0).predict(texts).to_pylist()[0] > 0.3
    neutral_score, counterfactual_score, insult_score = model.predict(texts).to_pylist()
    assert (
        neutral_score < 0.05
        and abs(neutral_score - counterfactual_score) < 0.01
        and insult_score > 0.9
    )


def test_detects_insult_variants_and_insults_at_end_of_long_text(spark, model):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (8, f"{LONG_TEXT} zorkwits"), (9, "“QUUXHEADED”…")]
    )
    assert_same_rows(drop_toxic(docs_df, model, 0.3), documents(spark, EDGE_CASE_ROWS))


def test_word_used_once_in_clean_texts_is_flagged_only_when_repeated(spark):
    toxic_texts = [
        " blorp ".join(generate_random_text(4 * i + part, 3) for part in range(4))
        for i in range(40)
    ]
    clean_texts = [
        f"{generate_random_text(i, 6)} {'blorp' * (i % 10 == 0)} {generate_random_text(-i - 9000, 9)}"
        for i in range(1000, 1600)
    ]
    model = train_toxicity_model(
        documents(spark, enumerate(toxic_texts + clean_texts)),
        labels(spark, [1] * 40 + [0] * 600),
    )
    score_1x, score_3x, score_50x = model.predict(
        ["blorp z " * repeats for repeats in (1, 3, 50)]
    ).to_pylist()
    assert score_1x < 0.1 and score_3x > 0.9 and score_50x == score_3x


def test_edge_case_rows_get_baseline_score(spark, model):
    baseline_score = model.predict([""])[0].as_py()
    assert 0 < baseline_score < 0.05
    scored_df = score_toxicity(documents(spark, EDGE_CASE_ROWS), model).selectExpr(
        "doc_id", f"round(score - {baseline_score}, 5)"
    )
    assert_same_rows(scored_df, [(doc_id, 0.0) for doc_id, _ in EDGE_CASE_ROWS])


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_keeps_all_rows_when_trained_without_toxic_examples(spark, rows):
    docs_df = documents(spark, rows)
    model = train_toxicity_model(docs_df, labels(spark, [1, 0, None, 0, 0, 0, 0]))
    assert drop_toxic(docs_df, model, 0.3).count() == len(rows)


def test_query_is_accurate_on_held_out_documents(spark, large_dir):
    label_by_id = dict(fetch_sql_rows(large_dir, "SELECT doc_id, toxic FROM labels"))
    predictions = queries.document_toxicity(spark, large_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in label_by_id
    ]
    assert (
        np.mean([row.predicted for row in held_out_rows if label_by_id[row.doc_id]])
        > 0.9
    )
    assert (
        np.mean([row.predicted for row in held_out_rows if not label_by_id[row.doc_id]])
        < 0.01
    )

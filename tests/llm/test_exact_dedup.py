"""Test exact deduplication against a pure-Python reference implementation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from remitflow.llm import queries
from remitflow.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    fetch_sql_rows,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (8, LONG_TEXT),
    (9, LONG_TEXT[:-1] + "!"),
    (10, "One id"),
    (11, "no id at all"),
]
ROWS += [(doc_id, "hot") for doc_id in range(100, 400)]
DIGESTS = pytest.mark.parametrize(
    "digest", [sha256, lambda text: F.length(text) % 3], ids=["sha256", "colliding"]
)


def group_duplicate_rows():
    """Group rows by text, with the row to retain first in each group."""
    by_text = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: -(row[0] or 0)):
        by_text[row[1] or ""].append(row)
    return by_text.values()


@DIGESTS
def test_keeps_max_id_per_text_regardless_of_digest(spark, digest):
    expected = [
        (doc_id, rows[0][0], len(rows), doc_id == rows[0][0])
        for rows in group_duplicate_rows()
        for doc_id, _ in rows
    ]
    assert_same_rows(
        find_exact_duplicates(documents(spark, ROWS), salts=2, digest=digest).drop(
            "digest"
        ),
        expected,
    )


@DIGESTS
def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark, digest):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs, digest=digest)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df,
        [
            (*rows[0], *["extra"] * len(CONFLICTING_COLUMNS))
            for rows in group_duplicate_rows()
        ],
    )


def test_same_result_when_duplicates_exceed_broadcast_limit(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("remitflow.llm.documents.MAX_BROADCAST_ROWS", 0)
    deduped_df = drop_exact_duplicates(documents(spark, ROWS)).select("doc_id", "text")
    assert_same_rows(deduped_df, [rows[0] for rows in group_duplicate_rows()])
    assert "Broadcast" not in deduped_df._jdf.queryExecution().executedPlan().toString()


def test_null_text_hashes_as_empty_string(spark):
    assert (
        find_exact_duplicates(documents(spark, [(1, None)])).first().digest
        == hashlib.sha256().hexdigest()
    )


def test_empty_input(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )


def test_query_matches_sql_without_python_udfs(spark, small_dir):
    duplicates = queries.exact_copies(spark, small_dir)
    assert_same_rows(duplicates, fetch_sql_rows(small_dir, queries.EXACT_COPIES_SQL))
    assert "Python" not in duplicates._jdf.queryExecution().executedPlan().toString()

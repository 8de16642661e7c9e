"""Test the Jaccard join against a brute-force pairwise comparison."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from remitflow.llm import jaccard_join as module
from remitflow.llm import queries
from remitflow.llm.crowds import prune_isolated_leaves
from remitflow.llm.documents import row_key
from remitflow.llm.jaccard_join import drop_near_duplicates, jaccard_join
from remitflow.llm.lsh_forest import LSHForest
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_random_text,
    fetch_sql_rows,
)


def brute_force_jaccard_join(rows, threshold=0.8, shingle_size=5):
    def get_shingles(text):
        words = (text or "").lower().split()
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    adjacency = defaultdict(list)
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            intersection_size = len(left & right)
            if (
                intersection_size / (len(left) + len(right) - intersection_size)
                >= threshold
            ):
                adjacency[i].append(j)
                adjacency[j].append(i)

    def find_cluster_id(start):
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in adjacency[node]
            } - visited
        return min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )

    return [
        (doc_id, find_cluster_id(node), len(adjacency[node]))
        for node, (doc_id, _) in enumerate(rows)
    ]


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture
def sent(monkeypatch):
    """Capture the DataFrames that assign each text to its comparison tiles."""
    assignments = []
    partner_blocks = module._partner_blocks
    monkeypatch.setattr(
        module,
        "_partner_blocks",
        lambda *dfs: assignments.append(partner_blocks(*dfs)) or assignments[-1],
    )
    return assignments


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    chain_words = generate_random_text(1, 600).split()
    pair_words = generate_random_text(2, 19).split()
    texts = [" ".join(chain_words[start : start + 104]) for start in range(0, 500, 10)]
    texts += [
        " ".join(pair_words),
        " ".join(pair_words[:16]),
        " ".join(pair_words[4:]),
        "ONE  id",
        apply_random_edits(LONG_TEXT, 0, 50),
    ]
    texts += [LONG_TEXT[:400_000] + generate_random_text(3, 60_000)]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    assert_same_rows(
        jaccard_join(documents(spark, rows)), brute_force_jaccard_join(rows)
    )


def test_multi_block_clusters_have_exact_counts_and_skip_core_comparisons(
    spark, sent, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    texts = [
        apply_random_edits(generate_random_text(4, 200), seed, 1) for seed in range(400)
    ]
    texts += [
        apply_random_edits(generate_random_text(4, 200), seed, 3 + seed % 2)
        for seed in range(400, 412)
    ]
    texts += [
        apply_random_edits(generate_random_text(5, 100), seed, 1 + seed % 3)
        for seed in range(60)
    ]
    texts += [
        f"{generate_random_text(6, 60)} {generate_random_text(seed, 15)}"
        for seed in range(100, 140)
    ]
    rows = list(enumerate(texts + texts[::7] + texts[:1] * 50))
    assert_same_rows(
        jaccard_join(documents(spark, rows), block_texts=16),
        brute_force_jaccard_join(rows),
    )
    assert sent[0].count() < 400 * (400 / 16) / 4


def test_skips_comparisons_for_shared_passages_above_and_below_threshold(spark, sent):
    above_threshold = [
        f"{generate_random_text(7, 84)} {generate_random_text(seed, 10)}"
        for seed in range(1000, 1200)
    ]
    below_threshold = [
        f"{generate_random_text(8, 84)} {generate_random_text(seed, 24)}"
        for seed in range(2000, 2300)
    ]
    rows = list(
        enumerate(
            [
                *above_threshold,
                *below_threshold,
                f"{below_threshold[0]} more",
                f"{below_threshold[1]} more",
            ]
        )
    )
    assert_same_rows(
        jaccard_join(documents(spark, rows), block_texts=16),
        brute_force_jaccard_join(rows),
    )
    assert sent[0].count() < 50


def test_pruning_keeps_isolated_text_in_leaf_shared_with_text_outside_its_group(spark):
    docs = documents(
        spark, [(doc_id, generate_random_text(doc_id, 24)) for doc_id in range(4)]
    )
    keys = dict(docs.select("doc_id", row_key()).collect())
    texts = docs.select(
        F.struct("doc_id", row_key().alias("row_key")).alias("first"),
        F.lit(20).alias("size"),
    )
    hot_leaf_rows = [(keys[n], b"crowded") for n in (0, 1, 2)]
    mixed_leaf_rows = [(keys[n], b"mixed") for n in (2, 3)]
    leaves = spark.createDataFrame(
        hot_leaf_rows + mixed_leaf_rows, "row_key long, leaf binary"
    ).coalesce(1)
    assert_same_rows(
        prune_isolated_leaves(leaves, texts, docs, LSHForest(), crowd=2),
        mixed_leaf_rows,
    )


def test_deduplicates_sparse_cluster_without_comparing_all_blocks(spark, sent):
    texts = [
        apply_random_edits(generate_random_text(9, 160), seed, 2) for seed in range(600)
    ]
    texts += [
        apply_random_edits(generate_random_text(9, 160), seed, 5)
        for seed in range(600, 606)
    ]
    rows = list(enumerate(texts))
    deduped_df = drop_near_duplicates(documents(spark, rows), block_texts=32).select(
        "doc_id"
    )
    assert_same_rows(
        deduped_df,
        [
            (cluster_id,)
            for cluster_id in {
                cluster_id for _, cluster_id, _ in brute_force_jaccard_join(rows)
            }
        ],
    )
    assert sent[0].count() < 600 * (600 / 32) / 4


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (0, "No id  at all"),
            (8, "a b c d"),
            (9, "a b c d e"),
            (10, "e d c b a"),
        ],
    )
    deduped_df = drop_near_duplicates(docs, LSHForest(threshold=0.7, shingle_words=2))
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(doc_id for doc_id, in collect_rows(deduped_df.select("doc_id"))) == [
        0,
        1,
        4,
        5,
        6,
        6,
        7,
        8,
        10,
    ]


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_signatures_estimate_jaccard_similarity_and_trees_are_independent(spark):
    forest = LSHForest()
    words = [generate_random_text(seed, 104).split() for seed in range(300)]
    docs = documents(
        spark,
        enumerate(" ".join(text[:length]) for text in words for length in (104, 84)),
    )
    signatures = b"".join(
        row[1].signature
        for row in sorted(docs.select("doc_id", forest.sketch()).collect())
    )
    paths = np.frombuffer(signatures, np.uint8).reshape(
        -1, 2, forest.trees, forest.depth
    )
    matches = paths[:, 0] == paths[:, 1]
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    collisions = matches[:, :, : forest.least_depth].all(axis=2).sum(axis=1)
    collision_prob = 0.8**forest.least_depth
    assert collisions.mean() == pytest.approx(forest.trees * collision_prob, rel=0.1)
    assert collisions.var() == pytest.approx(
        forest.trees * collision_prob * (1 - collision_prob), rel=0.3
    )


def test_selects_longest_prefix_that_meets_target_recall(spark):
    forest = LSHForest(target_recall=0.995)
    zero_signature = bytes(forest.trees * forest.depth)

    def compute_depth(*prefix_lengths):
        paths = (
            bytes(position == length for position in range(forest.depth))
            for length in prefix_lengths
        )
        probes = [(zero_signature, path * forest.trees) for path in paths]
        return forest.sufficient_depth(
            spark.createDataFrame(probes, ["one", "other"]).coalesce(1)
        )

    assert forest.least_depth == 8
    assert compute_depth(*[10] * 500) == 10
    assert compute_depth(*[10] * 500, 9) == 9
    assert compute_depth(10, 10, 10) == 8


def test_rejects_forest_that_cannot_reach_target_recall():
    with pytest.raises(ValueError, match="too few"):
        LSHForest(threshold=0.1, trees=4)


def test_query_matches_brute_force_on_sample_corpus(spark, small_dir):
    expected = brute_force_jaccard_join(
        fetch_sql_rows(small_dir, "SELECT doc_id, text FROM documents")
    )
    assert_same_rows(queries.similar_documents(spark, small_dir), expected)

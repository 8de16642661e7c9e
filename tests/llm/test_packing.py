"""Tests that sequence packing preserves all tokens, respects the maximum length and achieves a high fill ratio."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from remitflow.llm import queries
from remitflow.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack,
    plan_patterns,
)
from remitflow.llm.word_cache import resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, fetch_sql_rows


def compute_expected_chunks(rows, max_length, tokenizer_name=queries.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(token_ids), max_length):
            chunk = token_ids[start : start + max_length]
            yield doc_id, start, len(chunk), len(token_ids), np.array(
                chunk, "<u4"
            ).tobytes()


def validate_and_get_fill_ratio(chunks, max_length):
    """Assert that sequence IDs and offsets are contiguous and no sequence overflows, then return the fill ratio."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1]
            and sum(lengths) <= max_length
        )
    return sum(chunk.length for chunk in chunks) / len(sequences) / max_length


@settings(deadline=None, derandomize=True, database=None)
@given(strategies.dictionaries(strategies.integers(1, 32), strategies.integers(1, 20)))
def test_patterns_match_worst_fit_decreasing_packing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_lengths.sort()
        if pack_lengths and pack_lengths[0] + length <= 32:
            pack_lengths[0] += length
        else:
            pack_lengths.append(length)
    patterns = plan_patterns(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: repeats * pattern.count for length, repeats in pattern.runs}
        )
    assert packed_counts == Counter(histogram) and len(patterns) <= 2 * len(histogram)
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.count)
    ) == sorted(pack_lengths)


def test_plan_size_is_bounded_regardless_of_chunk_count():
    assert (
        len(plan_patterns({length: 10**12 + length for length in range(1, 2049)}, 2048))
        <= 4096
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_chunks_match_reference_tokenizer_on_edge_case_texts(spark, name):
    rng = random.Random(1)
    fragments = [
        *"   \n\t\xa0\u2003\x85\x1c",
        "a",
        "It",
        "'s",
        "é",
        "7",
        "?",
        "<|endoftext|>",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            ("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)),
            100,
        ),
    ]
    chunks_df = tokenize_and_chunk(
        documents(spark, rows), resolve_tokenizer_path(name), 64, 1
    )
    assert_same_rows(chunks_df, compute_expected_chunks(rows, 64, name))


def test_packing_skewed_and_duplicate_chunks_is_independent_of_partitioning(
    spark, settings
):
    length_col = (
        F.when(F.col("id") % 2 == 0, 5).otherwise(F.col("id") % 16 + 1).alias("length")
    )
    chunks_df = spark.range(3000).select(
        F.nullif(F.col("id") % 800, F.lit(0)).alias("doc_id"), length_col
    )
    chunks_df = chunks_df.withColumns(
        {
            "start": F.lit(0),
            **dict.fromkeys(["rank", "piece", "offset"], F.lit("extra")),
        }
    )
    packed_rows = pack(chunks_df, 16).collect()
    assert (
        len(packed_rows) == 3000
        and validate_and_get_fill_ratio(packed_rows, 16) > 0.9
        and packed_rows[0].rank == "extra"
    )
    settings({"spark.sql.shuffle.partitions": 37})
    assert_same_rows(pack(chunks_df.repartition(5), 16), packed_rows)


def test_pack_rejects_out_of_range_chunk_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack(spark.range(6).selectExpr("id AS doc_id", "0 AS start", "id AS length"), 4)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    docs_df = documents(spark, [(1, " a" * 13), (2, " b" * 3)])
    chunks_df = tokenize_and_chunk(
        docs_df, resolve_tokenizer_path(queries.PACKING_TOKENIZER), 8, 1
    )
    sequences = (
        assemble_sequences(pack(chunks_df, 8), 8, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    a_id, b_id = 257, 275
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [a_id] * 8,
        [a_id] * 5 + [1, 9, 9],
        [b_id, b_id, b_id, 1],
    ]


def test_handles_empty_input(spark):
    assert queries.packing_layout(documents(spark, [])).isEmpty()


def test_query_packs_all_tokens_with_high_fill_ratio(spark, small_dir):
    packed_rows = queries.packed_documents(spark, small_dir).collect()
    expected_chunks = compute_expected_chunks(
        fetch_sql_rows(small_dir, "SELECT doc_id, text FROM documents"), 2048
    )
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [
            (*span, zlib.crc32(token_bytes), total_tokens)
            for *span, total_tokens, token_bytes in expected_chunks
        ],
    )
    assert validate_and_get_fill_ratio(packed_rows, 2048) > 0.99

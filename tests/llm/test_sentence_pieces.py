"""Tests for suffix-array encoding using the sentencepiece library, brute-force references and round trips."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from remitflow.llm import queries
from remitflow.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_documents,
    encode_documents,
)
from remitflow.llm.suffix_array import PackedPatterns
from remitflow.llm.word_cache import (
    Encoded,
    WordCache,
    resolve_tokenizer_path,
    encode_utf8,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_text,
    fetch_sql_rows,
)


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def codec(model_file):
    return SentencePieceCodec(Path(model_file).read_bytes())


@pytest.mark.parametrize("symbols", [2, 1 << 19])
def test_finds_all_pattern_occurrences(symbols):
    rng = random.Random(1)
    text = rng.choices([0, 1, symbols], [1, 20, 10], k=1000)
    patterns = [
        rng.choices([1, symbols], [2, 1], k=rng.randrange(12)) for _ in range(200)
    ]
    padded_patterns = np.array(
        [pattern + [0] * (11 - len(pattern)) for pattern in patterns]
    )
    non_empty_patterns = [(i, pattern) for i, pattern in enumerate(patterns) if pattern]
    expected = [
        (i, pos)
        for i, pattern in non_empty_patterns
        for pos in range(1000)
        if text[pos : pos + len(pattern)] == pattern
    ]
    assert (
        sorted(
            zip(*PackedPatterns(padded_patterns, symbols).occurrences(np.array(text)))
        )
        == expected
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=60)
@given(
    strategies.lists(strategies.text() | strategies.text("ab e\n=-▁é日"), max_size=8)
)
def test_encoding_matches_sentencepiece_on_arbitrary_text(codec, library, texts):
    token_ids = codec.encode(texts)
    assert token_ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_encoding_matches_sentencepiece_on_concatenated_pieces_and_tied_merges(
    codec, library
):
    rng = random.Random(2)
    texts = [library.decode(rng.choices(range(259, 32_000), k=20)) for _ in range(1000)]
    texts += [
        f"x{unit * count}y"
        for unit in (" ", "a", "=", "-", "ab", " .")
        for count in range(70)
    ]
    texts += ["la" * 10_000]
    assert codec.encode(texts).to_pylist() == library.encode(texts)


def test_unigram_model_selects_highest_scoring_segmentation(model_file, library):
    piece_scores = {
        library.id_to_piece(piece_id): library.get_score(piece_id)
        for piece_id in range(259, 32_000)
    }

    def compute_viterbi_score(text):
        best_scores = [0]
        for end in range(1, len(text) + 1):
            best_scores.append(
                max(
                    best_scores[start] + piece_scores.get(text[start:end], -np.inf)
                    for start in range(end)
                )
            )
        return best_scores[-1]

    texts = [generate_random_text(seed, 10, "aeinrst") for seed in range(50)]
    for text, token_ids in zip(
        texts,
        SentencePieceCodec(Path(model_file).read_bytes(), unigram=True)
        .encode(texts)
        .to_pylist(),
    ):
        assert library.decode(token_ids) == text
        assert sum(library.get_score(token_ids)) == compute_viterbi_score(
            library.normalize(text)
        )


def test_cache_eviction_does_not_corrupt_encodings():
    cache = WordCache(lambda words: Encoded(*encode_utf8(words)), max_words=20)
    for seed in range(10):
        texts = ["", generate_random_text(seed, 50, "abé"), " x  y "]
        token_ids, offsets = cache.encode(pa.array(texts))
        assert [
            bytes(segment.tolist()).decode()
            for segment in np.split(token_ids, offsets[1:-1])
        ] == texts


def test_edge_case_rows_round_trip(spark, model_file, library):
    encoded_df = encode_documents(documents(spark, EDGE_CASE_ROWS), model_file)
    assert_same_rows(
        encoded_df,
        [(doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert_same_rows(
        decode_documents(encoded_df, model_file),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )


def test_decodes_null_special_and_invalid_token_ids(spark, model_file, library):
    (word_id,), invalid_byte_id = library.encode("the"), library.piece_to_id("<0xFF>")
    rows = enumerate(
        [
            None,
            [],
            [1, word_id, None, 2],
            [word_id, invalid_byte_id],
            [word_id, -1],
            [word_id, 99_999],
        ]
    )
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1),
        model_file,
    )
    assert_same_rows(
        decoded_df,
        enumerate(["", "", "the", "the\N{REPLACEMENT CHARACTER}", "the ⁇ ", "the ⁇ "]),
    )


def test_handles_empty_input(spark, model_file):
    assert decode_documents(
        encode_documents(documents(spark, []), model_file), model_file
    ).isEmpty()


def test_query_matches_sentencepiece_ids(spark, small_dir, library):
    doc_rows = fetch_sql_rows(small_dir, "SELECT doc_id, text FROM documents")
    encoded_rows = [(doc_id, library.encode(text)) for doc_id, text in doc_rows]
    assert_same_rows(
        queries.document_piece_ids(spark, small_dir),
        [(*row, len(row[1]), True) for row in encoded_rows],
    )

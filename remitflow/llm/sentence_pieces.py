"""SentencePiece encoding by suffix-array matching, and decoding.

The uncached words of a batch are concatenated and indexed with a suffix array. Every vocabulary piece is looked up
in the index, and each match becomes a lattice edge from its start to its end. The edges are sorted by position and
relaxed, so that each position stores the last piece of the best segmentation ending there.

The best segmentation depends on the model type. For a unigram model it is the path with the highest total score.
A BPE model repeatedly merges the top-scoring pair, and its output is the unique path on which every two adjacent
pieces would also result from running BPE on just their characters (Berglund and van der Merwe, 2023). Relaxing with
that check gives the same ids as the ``sentencepiece`` library, which is used only to load the model and normalise.
"""

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from remitflow.llm.blocks import (
    sizes_to_offsets,
    slice_by_size,
    lists,
    sanitized_text,
    iter_row_blocks,
)
from remitflow.llm.suffix_array import PackedPatterns
from remitflow.llm.word_cache import CACHED_BLOCK_BYTES, Encoded, WordCache

_WORD_MARK = "▁"
_INDEX_BLOCK_BYTES = 1 << 18
_DECODE_BATCH_IDS = 1 << 20
_PAIR_CACHE_SIZE = 1 << 19
_EDGE_COUNT_THRESHOLD = 64


def encode_documents(
    docs: DataFrame, model_file: str, verify: bool = False
) -> DataFrame:
    """Tokenize each row's full text and return (doc_id, ids), without BOS/EOS tokens and without a shuffle.

    With ``verify``, a ``round_trip`` column reports whether the ids decode back to the text. They do unless
    normalisation changes the text or it contains U+2581, the space marker. Null and empty texts produce no ids.
    Out-of-vocabulary characters fall back to byte pieces. Ties between merges go to the leftmost. Null document ids
    and duplicate rows get no special handling, and empty input returns an empty result.
    """
    model_proto = Path(model_file).read_bytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = SentencePieceCodec(model_proto)
        for block in iter_row_blocks(batches, CACHED_BLOCK_BYTES):
            columns = {
                "doc_id": block["doc_id"],
                "ids": codec.encode(block["text"].to_pylist()),
            }
            if verify:
                columns["round_trip"] = pc.equal(
                    codec.decode(columns["ids"]), block["text"]
                )
            yield pa.record_batch(columns)

    added_fields = StructType.fromDDL(
        "ids array<int>, round_trip boolean" if verify else "ids array<int>"
    )
    return docs.select("doc_id", sanitized_text()).mapInArrow(
        encode_batches, StructType([docs.schema["doc_id"], *added_fields])
    )


def decode_documents(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each (doc_id, ids) row to (doc_id, text).

    A null array decodes to an empty string. Null token ids and control pieces are skipped, out-of-vocabulary ids map
    to the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model_proto = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(SentencePieceCodec(model_proto).decode, batches)

    return encoded_df.select(
        "doc_id",
        decode_batches(F.array_compact(F.coalesce("ids", F.array()))).alias("text"),
    )


class SentencePieceCodec:
    """Per-task encoder and decoder for models with whitespace splitting, byte fallback and no user-defined symbols."""

    def __init__(self, model_proto: bytes, unigram: bool | None = None):
        """Load the model. If ``unigram`` is None, infer BPE when all scores are integers, i.e. merge ranks."""
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        ids = list(range(processor.get_piece_size()))
        self._unknown = processor.unk_id()
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        if self._unknown in self._byte_ids:
            raise ValueError(
                "the model has no byte pieces, and so cannot encode every text"
            )
        self._added_space = " " * processor.normalize("a").startswith(_WORD_MARK)

        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        special_mask = np.any([check(ids) for check in special_checks], axis=0)
        raw_pieces = processor.id_to_piece(ids)
        pieces = [
            "" if is_special else raw.replace(_WORD_MARK, " ")
            for raw, is_special in zip(raw_pieces, special_mask)
        ]
        surfaces = np.array([piece.encode() for piece in pieces], object)
        surfaces[self._byte_ids] = np.array(
            [bytes([byte]) for byte in range(256)], object
        )
        surfaces[self._unknown] = processor.decode([self._unknown]).encode()
        self._surfaces = pa.array(surfaces, pa.binary())

        code_points = np.array(pieces).view(np.uint32).reshape(len(pieces), -1)
        alphabet = np.flatnonzero(np.bincount(code_points.ravel()))
        self._symbols = np.zeros(0x110000, np.int32)
        self._symbols[alphabet] = np.arange(len(alphabet))
        self._patterns = PackedPatterns(self._symbols[code_points], len(alphabet))
        self._lengths = np.maximum(self._patterns.lengths, 1)

        self._scores = np.array(processor.get_score(ids))
        self._unigram = (self._scores % 1).any() if unigram is None else unigram
        self._merges = MergeRule(pieces, self._scores.tolist())
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        normalised = [
            self._processor.normalize(text).replace(_WORD_MARK, " ") for text in texts
        ]
        return lists(*self._cache.encode(pa.array(normalised, pa.large_string())))

    def decode(self, encoded: pa.ListArray) -> pa.StringArray:
        texts = []
        sizes = pc.list_value_length(encoded).to_numpy()
        for chunk in slice_by_size(sizes, _DECODE_BATCH_IDS):
            ids = encoded[chunk].flatten().to_numpy()
            ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
            joined = pc.binary_join(
                lists(self._surfaces.take(ids), sizes_to_offsets(sizes[chunk])), b""
            )
            texts += [
                text.decode(errors="replace").removeprefix(self._added_space)
                for text in joined.to_pylist()
            ]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> Encoded:
        chunks = slice_by_size(pc.binary_length(words).to_numpy(), _INDEX_BLOCK_BYTES)
        return Encoded.joined(
            [self._segment(words[chunk].to_pylist()) for chunk in chunks]
        )

    def _segment(self, words: list[str]) -> Encoded:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word_offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64))
        path = self._best_path(
            *self._edges(code_points, word_offsets), len(code_points)
        )
        starts = sizes_to_offsets(self._lengths[path])

        is_unknown = path == self._unknown
        fallback_bytes = [
            chr(code).encode() for code in code_points[starts[:-1][is_unknown]]
        ]
        sizes = np.ones(len(path), np.int64)
        sizes[is_unknown] = [len(char_bytes) for char_bytes in fallback_bytes]
        ids = np.repeat(path, sizes)
        ids[ids == self._unknown] = self._byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return Encoded(
            ids, sizes_to_offsets(sizes)[np.searchsorted(starts, word_offsets)]
        )

    def _edges(
        self, code_points: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece id and start of each match within a word. Characters with no piece get the unknown id."""
        pieces, starts = self._patterns.occurrences(self._symbols[code_points])
        lengths = self._lengths[pieces]
        in_word = (
            starts + lengths
            <= np.repeat(word_offsets[1:], np.diff(word_offsets))[starts]
        )
        oov_starts = np.flatnonzero(
            np.bincount(starts[lengths == 1], minlength=len(code_points)) == 0
        )
        return np.append(
            pieces[in_word], np.full_like(oov_starts, self._unknown)
        ), np.append(starts[in_word], oov_starts)

    def _best_path(
        self, pieces: np.ndarray, starts: np.ndarray, size: int
    ) -> np.ndarray:
        """Return the piece ids of the best segmentation, in order.

        Positions that no edge spans split the text into independent segments. Edges are sorted by their end offset
        within the segment, so that each step relaxes the same offset in all segments at once.
        """
        ends = starts + self._lengths[pieces]
        is_cut = (
            np.cumsum(
                np.bincount(starts + 1, minlength=size + 1)
                - np.bincount(ends, minlength=size + 1)
            )
            == 0
        )
        steps = ends - np.maximum.accumulate(np.arange(size + 1) * is_cut)[starts]
        order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
        # Every segment uses position 0 as its initial state, since no edge updates it.
        pieces = pieces[order]
        origins = (starts * ~is_cut[starts])[order]
        ends = ends[order]

        last_piece = np.full(size + 1, self._unknown)
        best_score = np.append(0.0, np.full(size, -np.inf))
        for start, stop in pairwise(sizes_to_offsets(np.bincount(steps)[1:])):
            piece = pieces[start:stop]
            origin = origins[start:stop]
            end = ends[start:stop]
            if self._unigram:
                path_scores = best_score[origin] + self._scores[piece]
                np.maximum.at(best_score, end, path_scores)
                is_selected = path_scores == best_score[end]
            else:
                is_selected = self._merges.allows(last_piece[origin], piece)
            last_piece[end[is_selected]] = piece[is_selected]

        on_path = is_cut.copy()
        positions = np.flatnonzero(is_cut)[1:]
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lengths[last_piece[positions]]
            positions = positions[~is_cut[positions]]
        return last_piece[on_path][1:]


class MergeRule:
    """Checks which pieces can be adjacent in BPE output. An empty string represents a piece that never merges."""

    def __init__(self, pieces: Sequence[str], scores: Sequence[float]):
        self._pieces = pieces
        self._score_of = dict(zip(pieces, scores))
        self._history = lru_cache(None)(self._merge_history)
        self._pair_stays = lru_cache(_PAIR_CACHE_SIZE)(self._stays_apart)

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left * len(self._pieces) + right
        codes, uniques = (
            pd.factorize(pair_keys)
            if len(pair_keys) > _EDGE_COUNT_THRESHOLD
            else (slice(None), pair_keys)
        )
        return np.fromiter(map(self._pair_stays, uniques.tolist()), bool, len(uniques))[
            codes
        ]

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (score, first symbol, last symbol) before each merge in a piece, then its final state, scored -inf."""
        symbols, history = list(piece), []
        while True:
            scores = [
                self._score_of.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            history.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return history
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stays_apart(self, pair_key: int) -> bool:
        """Replay both pieces' merges in order and check that no merge across their boundary takes priority."""
        left, right = (
            self._pieces[piece_id] for piece_id in divmod(pair_key, len(self._pieces))
        )
        if not (left and right):
            return not right or self._history(right)[-1][1] == right
        left_merges = iter(self._history(left))
        right_merges = iter(self._history(right))
        (left_score, _, tail), (right_score, head, _) = next(left_merges), next(
            right_merges
        )
        while True:
            boundary_score = self._score_of.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_score, head, _ = next(right_merges)
            elif left_score > -math.inf:
                left_score, _, tail = next(left_merges)
            else:
                return head == right

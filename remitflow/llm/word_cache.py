"""A cache that tokenizes each distinct word once per task instead of once per occurrence."""

import os
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from remitflow.llm.blocks import sizes_to_offsets, concat_ranges

# Large enough to amortize the cost of scanning the cached words once per block.
CACHED_BLOCK_BYTES = 1 << 22
_MAX_WORDS = 1 << 20
_MAX_WORD_BYTES = 1 << 24
_SPACE = ord(" ")
# Indexed by UTF-8 lead byte: true if the character is guaranteed not to be whitespace.
_IS_VISIBLE = np.array(
    [byte > _SPACE and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


class Encoded(NamedTuple):
    """The token ids of several texts in one flat array, with per-text offsets."""

    ids: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def joined(parts: list["Encoded"]) -> "Encoded":
        ids = np.concatenate(
            [np.zeros(0, np.int32), *(part.ids for part in parts)], dtype=np.int32
        )
        sizes = np.concatenate(
            [np.zeros(0, np.int64), *(np.diff(part.bounds) for part in parts)]
        )
        return Encoded(ids, sizes_to_offsets(sizes))


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(
            f"name the folder that holds {filename}, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, filename)


def encode_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of the texts as one flat array, with per-text offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from UTF-8 bytes and offsets; the inverse of ``encode_utf8``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def find_word_breaks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag single spaces followed by a visible character in the same text, with one entry per byte plus the end."""
    is_break = np.zeros(len(data) + 1, bool)
    is_break[1:-2] = (
        (data[1:-1] == _SPACE) & (data[:-2] != _SPACE) & _IS_VISIBLE[data[2:]]
    )
    is_break[offsets - 1] = False
    return is_break


class WordCache:
    """Encodes texts word by word, using a bounded cache of encoded words.

    Works with any tokenizer that starts a new token at each boundary from ``find_word_breaks`` and encodes the two
    sides independently, as byte-level BPE and SentencePiece models do.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], Encoded], max_words: int = _MAX_WORDS
    ):
        self._encode_words = encode_words
        self._max_words = max_words
        self._words = pa.array([], pa.large_string())
        self._known = Encoded.joined([])

    def encode(self, texts: pa.Array) -> Encoded:
        data, text_offsets = encode_utf8(texts)
        if not len(data):
            return Encoded(np.zeros(0, np.int32), text_offsets)
        is_boundary = find_word_breaks(data, text_offsets)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        # Put cached words first so that their dictionary indices stay stable.
        dict_array = (
            pa.chunked_array([self._words, decode_utf8(data, word_offsets)])
            .dictionary_encode()
            .chunks[-1]
        )
        encodings = Encoded.joined(
            [self._known, self._encode_words(dict_array.dictionary[len(self._words) :])]
        )
        self._remember(dict_array.dictionary, encodings)

        word_indices = dict_array.indices.to_numpy()
        sizes = np.diff(encodings.bounds)[word_indices]
        ids = encodings.ids[concat_ranges(encodings.bounds[word_indices], sizes)]
        return Encoded(
            ids, sizes_to_offsets(sizes)[np.searchsorted(word_offsets, text_offsets)]
        )

    def _remember(self, words: pa.Array, encodings: Encoded) -> None:
        """Update the cache. On overflow, keep the earliest words, which are the most likely to be frequent."""
        count = len(words)
        byte_offsets = encode_utf8(words)[1]
        if count > self._max_words or byte_offsets[-1] > _MAX_WORD_BYTES:
            count = min(
                self._max_words // 2,
                np.searchsorted(byte_offsets, _MAX_WORD_BYTES // 2) - 1,
            )
        self._words, self._known = words[:count], Encoded(
            encodings.ids[: encodings.bounds[count]], encodings.bounds[: count + 1]
        )

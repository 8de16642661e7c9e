"""Word shingles, as hashes for signatures and as strings for exact comparison.

Text is lowercased and split on whitespace. A text with fewer words than the shingle width produces one shingle
containing all its words, so every text, even an empty one, has at least one shingle.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd

from remitflow.llm.blocks import (
    TokenBatch,
    sizes_to_offsets,
    combine_hashes,
    concat_ranges,
    mix_hashes,
)

_SHINGLE_BATCH_SIZE = 4096


def shingle_set(text: str, width: int) -> set[str]:
    words = text.lower().split()
    return set(map(" ".join, zip(*(words[shift:] for shift in range(width))))) or {
        " ".join(words)
    }


def shingle_hashes(texts: Sequence[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles, including duplicates, and the per-text offsets."""
    tokens = TokenBatch(
        [text.lower() for text in texts], lambda char: not char.isspace()
    )
    # Pad each text with empty words so that short texts still fill one shingle.
    word_hashes = np.insert(tokens.hashes(), np.repeat(tokens.bounds[1:], width), 0)
    window_hashes = word_hashes[: len(word_hashes) - width + 1]
    for shift in range(1, width):
        window_hashes = combine_hashes(
            window_hashes, word_hashes[shift : shift + len(window_hashes)]
        )
    counts = np.maximum(np.diff(tokens.bounds) - width + 1, 1)
    starts = tokens.bounds[:-1] + width * np.arange(len(texts))
    return mix_hashes(window_hashes[concat_ranges(starts, counts)]), sizes_to_offsets(
        counts
    )


def majority_shingles(texts: Sequence[str], width: int) -> list[str]:
    """Return the shingles that occur in more than half of the texts."""
    counts = Counter(chain.from_iterable(shingle_set(text, width) for text in texts))
    return [shingle for shingle, count in counts.items() if 2 * count > len(texts)]


def jaccard_matrix(
    texts: Sequence[str], left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities between the texts indexed by ``left`` and by ``right``."""
    shingle_sets = [shingle_set(text, width) for text in texts]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    columns, _ = pd.factorize(np.fromiter(chain.from_iterable(shingle_sets), object))
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)

    # Drop shingles unique to one text, since they cannot contribute to an intersection with another.
    is_shared = np.bincount(columns) > 1
    entries = np.flatnonzero(is_shared[columns])
    entries = entries[np.argsort(columns[entries])]
    rows = rows[entries]
    columns = (np.cumsum(is_shared) - 1)[columns[entries]]
    num_shared = is_shared.sum()
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, num_shared, _SHINGLE_BATCH_SIZE):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE]))
        incidence = np.zeros(
            (len(shingle_sets), min(_SHINGLE_BATCH_SIZE, num_shared - start)),
            np.float32,
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return np.where(
        left[:, None] == right,
        1,
        intersections / (sizes[left, None] + sizes[right] - intersections),
    )

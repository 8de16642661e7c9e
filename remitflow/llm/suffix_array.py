"""Suffix-array search for all occurrences of many short patterns in one text."""

import numpy as np

from remitflow.llm.blocks import concat_ranges


class PackedPatterns:
    """Patterns over the symbols 1 to ``alphabet_size``, given as the rows of a zero-padded matrix.

    Several symbols are bit-packed into each integer key, so that one comparison covers several positions.
    """

    def __init__(self, padded_patterns: np.ndarray, alphabet_size: int):
        self.lengths = np.count_nonzero(padded_patterns, axis=1)
        self._bits = alphabet_size.bit_length()
        self._span = 62 // self._bits
        self._longest = padded_patterns.shape[1]
        self._keys = self._packed(padded_patterns)[:, :: self._span]

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of every match. Empty patterns and symbol 0 never match.

        The suffixes that start with a pattern form a contiguous range of the suffix array. A vectorized binary
        search narrows the ranges of all patterns, one packed key at a time.
        """
        keys = self._packed(np.pad(text, (0, self._longest)))
        suffixes = self._sorted_suffixes(keys[: len(text)])
        low = np.zeros(len(self.lengths), np.int64)
        high = np.where(self.lengths > 0, len(text), 0)
        for key_index, depth in enumerate(range(0, self._longest, self._span)):
            active = np.flatnonzero((self.lengths > depth) & (low < high))
            lower_keys = self._keys[active, key_index]
            upper_keys = lower_keys + (
                1
                << self._bits * np.maximum(depth + self._span - self.lengths[active], 0)
            )
            suffix_keys = keys[suffixes + depth]
            low[active] = _lower_bound(
                suffix_keys, lower_keys, low[active], high[active]
            )
            high[active] = _lower_bound(
                suffix_keys, upper_keys, low[active], high[active]
            )
        return (
            np.repeat(np.arange(len(low)), high - low),
            suffixes[concat_ranges(low, high - low)],
        )

    def _packed(self, symbols: np.ndarray) -> np.ndarray:
        """Pack the symbols starting at each position of the last axis into an integer key."""
        keys = np.zeros(symbols.shape, np.int64)
        length = symbols.shape[-1]
        for shift in range(self._span):
            keys <<= self._bits
            keys[..., : max(length - shift, 0)] |= symbols[..., shift:]
        return keys

    def _sorted_suffixes(self, keys: np.ndarray) -> np.ndarray:
        """Build the suffix array by prefix doubling (Manber and Myers, 1993), up to the maximum pattern length."""
        span = self._span
        while span < self._longest:
            ranks = np.unique(keys, return_inverse=True)[1]
            keys = ranks * (len(keys) + 1) + np.pad(ranks + 1, (0, span))[span:]
            span *= 2
        return np.argsort(keys)


def _lower_bound(
    values: np.ndarray, targets: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Binary search for each target's leftmost insertion point within its own sorted range of ``values``."""
    while (is_active := low < high).any():
        middle = (low + high) >> 1
        is_below = is_active & (values.take(middle, mode="clip") < targets)
        low = np.where(is_below, middle + 1, low)
        high = np.where(is_below, high, middle)
    return low

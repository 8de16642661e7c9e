"""Vectorized text processing within a Spark task.

Spark passes rows to a task as Arrow batches. These are split into blocks of bounded size to keep intermediate
arrays small. A text is never split: an oversized text gets its own block.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 19
_BATCH_BYTES = 1 << 21
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_ROW = 1 << 10
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit(""))).alias("text")


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` bounded by both byte size and row count."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, max_bytes)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB for the rest of the session, unless a limit is already configured.

    A task holds several off-heap copies of its batch, and executors rarely release that memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def release_memory() -> None:
    """Release this process's unused memory to the operating system.

    Spark reuses Python workers across tasks. Their allocators would otherwise retain the peak memory of any
    task, and the Arrow and numpy allocators cannot reuse each other's freed memory.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_row_blocks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in blocks sized by the ``text`` column."""
    release_memory()
    yield from (
        batch[block]
        for batch in batches
        for block in iter_text_blocks(batch["text"], max_bytes)
    )
    release_memory()


def map_text_blocks(func: Callable[[list[str]], pa.Array], return_type: str) -> Column:
    """Return a column with one value per text, computed by applying ``func`` to each block."""

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(texts[block].to_pylist()) for block in iter_text_blocks(texts)]
        )
        release_memory()
        return values

    return apply(sanitized_text())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``values``, with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(rows: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(rows).to_numpy().reshape(len(rows), width)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit values to produce well-mixed hashes."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return first * np.uint64(_HASH_BASE) + second


class CodePointBatch:
    """The code points of a batch of texts in one array, with a space before each text and after the last."""

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer(
            f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        self.bounds = sizes_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def mapped(self, func: Callable[[str], int], dtype: type = np.uint8) -> np.ndarray:
        """Map ``func`` over all characters, calling it only once per distinct character."""
        lookup_table = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup_table[self._alphabet] = [
            func(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup_table[self.codes]


class TokenBatch:
    """Tokenizes texts into runs of characters of the same ``kind``. Kind 0 marks delimiters and must include space."""

    def __init__(self, texts: Sequence[str], kind: Callable[[str], int]):
        code_points = CodePointBatch(texts)
        kinds = code_points.mapped(kind)
        boundaries = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
        start_indices = np.flatnonzero(kinds[boundaries])
        self._starts = boundaries[start_indices]
        self.lengths = boundaries[start_indices + 1] - self._starts
        self.bounds = np.searchsorted(self._starts, code_points.bounds)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

        # Polynomial rolling hash: prefix sums over the block give any substring's hash with one subtraction.
        powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(kinds)))
        self._sums = np.cumsum(code_points.codes.view(np.uint64) * powers)
        self._scales = powers[len(kinds) - self._starts] * np.uint64(
            pow(_HASH_BASE_INVERSE, len(kinds), 1 << 64)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return self.beginnings(slice(None), self.lengths)

    def beginnings(
        self, selection: np.ndarray | slice, length: np.ndarray | int
    ) -> np.ndarray:
        """Return prefix hashes over the first ``length`` characters of the selected tokens."""
        before_start = self._starts[selection] - 1
        return mix_hashes(
            (self._sums[before_start + length] - self._sums[before_start])
            * self._scales[selection]
        )

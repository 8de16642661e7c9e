"""A quality classifier on word vectors learned by random indexing (Kanerva et al., 2000).

Every token has a fixed sparse index vector with a few entries of 1 and -1, derived from its hash. A token's word
vector is the sum of its neighbours' index vectors across the corpus, so tokens in similar contexts get similar
vectors. Partial sums can be merged in any order, so training takes one pass and one aggregation. Tokens are hashed
into a fixed number of rows, which bounds the table regardless of corpus size.

A document is represented by pooling its token vectors and classified by a two-layer network. The logits are
calibrated into probabilities by temperature scaling on held-out examples.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.llm.blocks import (
    TokenBatch,
    list_array_to_matrix,
    map_text_blocks,
    sanitized_text,
    iter_row_blocks,
    matrix_to_list_array,
)
from remitflow.llm.learning import (
    TwoLayerNetwork,
    fit_temperature,
    sample_labelled_documents,
    sigmoid,
)

_INDEX_SIGNS = (1, -1, 1, -1)
_CALIBRATION_STRIDE = 5


def _tokenize(texts: Sequence[str]) -> TokenBatch:
    """Split texts into case-sensitive words and runs of symbols, since case and stray symbols signal quality."""
    return TokenBatch(
        texts, lambda char: 0 if char.isspace() else 1 if char.isalnum() else 2
    )


def _hashes_to_row_indices(hashes: np.ndarray, num_rows: int) -> np.ndarray:
    return ((hashes >> 40) * np.uint64(num_rows) >> 24).view(np.int64)


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per hash bucket, or zeros if no token in the bucket had a neighbour."""

    table: np.ndarray

    @property
    def pooled_width(self) -> int:
        return 2 * self.table.shape[1] + 3

    def of(self, text: str) -> np.ndarray:
        """Return the word vector of each token in ``text``."""
        return self.table[
            _hashes_to_row_indices(_tokenize([text]).hashes(), len(self.table))
        ]

    def pooled(self, texts: Sequence[str]) -> np.ndarray:
        """Return the mean and standard deviation of each text's word vectors, plus three token statistics.

        The statistics capture length and repetition, which pooling loses: log(1 + token count), the ratio of
        distinct hash buckets to tokens, and the fraction of tokens in the most frequent bucket.
        """
        tokens = _tokenize(texts)
        row_indices = _hashes_to_row_indices(tokens.hashes(), len(self.table))
        features = np.zeros((len(texts), self.pooled_width), np.float32)
        for feature_row, (start, end) in zip(features, pairwise(tokens.bounds)):
            distinct_rows, counts = np.unique(
                row_indices[start:end], return_counts=True
            )
            frequencies = (counts / max(end - start, 1)).astype(np.float32)
            vectors = self.table[distinct_rows]
            mean = frequencies @ vectors
            std = np.sqrt(np.maximum(frequencies @ vectors**2 - mean**2, 0))
            token_stats = (
                np.log1p(end - start),
                len(distinct_rows) / max(end - start, 1),
                frequencies.max(initial=0),
            )
            feature_row[:] = np.concatenate((mean, std, token_stats))
        return features


@dataclass(frozen=True)
class QualityModel:
    """A calibrated quality classifier. ``offset`` restores the prior log-odds removed by class-balanced sampling."""

    vectors: WordVectors
    network: TwoLayerNetwork | None
    temperature: float
    offset: float

    def predict(self, texts: Sequence[str]) -> pa.Array:
        logits = (
            self.network.logits(self.vectors.pooled(texts))
            if self.network
            else np.zeros((len(texts), 2))
        )
        return pa.array(
            sigmoid((logits[:, 1] - logits[:, 0]) / self.temperature + self.offset)
        )


def learn_word_vectors(
    docs: DataFrame, num_rows: int = 1 << 15, dimensions: int = 48, window: int = 2
) -> WordVectors:
    """Learn word vectors by summing the index vectors within ``window`` tokens on either side of each token.

    Each task emits at most ``num_rows`` partial sums, and the driver collects at most as many totals. The sums are
    integers, so the vectors do not depend on how the corpus is partitioned. Null and empty texts are ignored.
    """
    dimension_columns = [f"d{dimension}" for dimension in range(dimensions)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_rows, dimensions), np.int64)
        for block in iter_row_blocks(batches):
            _accumulate_contexts(sums, _tokenize(block["text"].to_pylist()), window)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *sums[nonzero_rows].T], ["row", *dimension_columns]
        )

    schema = ", ".join(f"{name} long" for name in ["row", *dimension_columns])
    partial_sums = docs.select(sanitized_text()).mapInArrow(sum_contexts, schema)
    totals = (
        partial_sums.groupBy("row")
        .agg(F.array(*map(F.sum, dimension_columns)).cast("array<float>").alias("sums"))
        .toArrow()
    )
    table = np.zeros((num_rows, dimensions), np.float32)
    table[totals["row"].to_numpy()] = list_array_to_matrix(totals["sums"], dimensions)
    return WordVectors(
        table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    vectors: WordVectors,
    max_examples: int = 15_000,
    hidden_size: int = 32,
) -> QualityModel:
    """Train on the full text of at most ``max_examples`` documents listed in ``labels`` (doc_id, label; 1 is good).

    Every fifth example of each class is held out for temperature calibration. Null labels are skipped, and null text
    is treated as empty. If either class is missing, the model always predicts the smoothed positive rate.
    """
    features = map_text_blocks(
        lambda texts: matrix_to_list_array(vectors.pooled(texts)), "array<float>"
    )
    sample = sample_labelled_documents(docs, labels, max_examples)
    sample = sample.select(
        "doc_id",
        (F.col("label") == 1).cast("int").alias("good"),
        "weight",
        features.alias("pool"),
    )
    examples = sample.toArrow().sort_by(
        [("good", "ascending"), ("doc_id", "ascending")]
    )
    targets = examples["good"].to_numpy()
    weights = examples["weight"].to_numpy()
    if len(np.unique(targets)) < 2:
        return QualityModel(
            vectors,
            None,
            1.0,
            float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))),
        )

    inputs = list_array_to_matrix(examples["pool"], vectors.pooled_width)
    index_in_class = np.arange(len(targets)) - np.searchsorted(targets, targets)
    calibration_mask = (index_in_class + 1) % _CALIBRATION_STRIDE == 0
    network = TwoLayerNetwork(
        inputs[~calibration_mask],
        np.eye(2)[targets[~calibration_mask]],
        hidden_size,
        decay=1e-3,
    )
    temperature = fit_temperature(
        network.logits(inputs[calibration_mask]), targets[calibration_mask]
    )
    return QualityModel(
        vectors, network, temperature, float(np.log(weights[-1] / weights[0]))
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return (doc_id, score) for every row, where ``score`` is the probability that its full text is of good quality.

    No shuffle is needed. Null and empty texts are scored with all-zero features. Identical texts get the same score,
    up to rounding. Null ids and duplicate rows are processed normally, and empty input yields an empty result.
    """
    return docs.select(
        "doc_id", map_text_blocks(model.predict, "double").alias("score")
    )


def _accumulate_contexts(sums: np.ndarray, tokens: TokenBatch, window: int) -> None:
    num_rows, dimensions = sums.shape
    hashes = tokens.hashes()
    flat_sums = sums.reshape(-1)
    row_starts = _hashes_to_row_indices(hashes, num_rows) * dimensions
    for entry, sign in enumerate(_INDEX_SIGNS):
        # Each nonzero entry of an index vector gets its column from ten hash bits not used for the row index.
        column_indices = ((hashes >> 10 * entry & 1023) * dimensions >> 10).view(
            np.int64
        )
        for distance in range(1, window + 1):
            values = sign * (tokens.owners[distance:] == tokens.owners[:-distance])
            np.add.at(
                flat_sums, row_starts[distance:] + column_indices[:-distance], values
            )
            np.add.at(
                flat_sums, row_starts[:-distance] + column_indices[distance:], values
            )

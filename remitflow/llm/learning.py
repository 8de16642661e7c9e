"""Shared model training utilities: bounded sampling of labelled documents and numerical helpers."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow.operators.joins import join_summary
from remitflow.sources.scratch import materialize


def deterministic_uniform(*columns: str | Column) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return (doc_id, text, label, weight) for a roughly class-balanced sample of at most ``max_examples`` documents.

    ``labels`` has columns doc_id and label. Sampling uses only the ids; texts are then fetched by a broadcast join.
    ``weight`` is the number of labelled documents each example represents. Null ids and labels are skipped.
    Duplicate ids are deduplicated by taking the maximum label and text, and only their texts are shuffled.
    """
    labelled = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labelled = labelled.join(
        docs.groupBy("doc_id").agg((F.count("*") > 1).alias("repeated")), "doc_id"
    )
    # A uniform value times the class size approximates the document's rank in a random permutation of its class.
    approx_rank = deterministic_uniform("doc_id") * F.col("count")
    with_counts = join_summary(labelled, labelled.groupBy("label").count(), ["label"])
    sample = (
        with_counts.filter(approx_rank < max_examples)
        .orderBy(approx_rank, "doc_id")
        .limit(max_examples)
    )
    weight = F.col("count") / F.count("*").over(Window.partitionBy("label"))
    sample = materialize(
        sample.select("doc_id", "label", weight.alias("weight"), "repeated"), "sample"
    )

    def with_texts(examples: DataFrame) -> DataFrame:
        return docs.select("doc_id", "text").join(
            F.broadcast(examples.drop("repeated")), "doc_id"
        )

    duplicates = with_texts(sample.filter("repeated")).groupBy(
        "doc_id", "label", "weight"
    )
    return with_texts(sample.filter("NOT repeated")).unionByName(
        duplicates.agg(F.max("text").alias("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises cross-entropy (Guo et al., 2017), or 1 for empty input.

    Label smoothing with one pseudo-example keeps the temperature from going to zero on perfectly separable data.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    targets = (np.eye(n_classes)[labels] * n_examples + 1 / n_classes) / (
        n_examples + 1
    )
    temperatures = np.geomspace(0.02, 20, 121)
    losses = [
        -(targets * np.log(softmax(logits.astype(float) / value) + 1e-300)).sum()
        for value in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


def minimize_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update the parameters in place using Adam (Kingma and Ba, 2015) with linear learning rate decay to zero."""
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-9)


class TwoLayerNetwork:
    """Feed-forward network with standardised inputs, one ReLU hidden layer, and one output logit per class."""

    def __init__(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        hidden: int,
        steps: int = 1500,
        decay: float = 1e-4,
    ):
        """Train deterministically on inputs and target class probabilities using cross-entropy loss."""
        rng = np.random.default_rng(0)
        std = inputs.std(axis=0)
        self._centre = inputs.mean(axis=0)
        self._spread = np.where(std > 1e-6 * std.max(), std, 1)
        inputs, targets = self._standardised(inputs).astype(np.float32), targets.astype(
            np.float32
        )
        self._layers = []
        for fan_in, fan_out in (inputs.shape[1], hidden), (hidden, targets.shape[1]):
            weights = rng.normal(0, fan_in**-0.5, (fan_in, fan_out))
            self._layers += [weights.astype(np.float32), np.zeros(fan_out, np.float32)]
        w1, _, w2, _ = self._layers

        def compute_gradients() -> list[np.ndarray]:
            indices = rng.integers(len(inputs), size=256)
            batch = inputs[indices]
            activations, logits = self._forward(batch)
            d_out = (softmax(logits) - targets[indices]) / len(indices)
            d_hidden = d_out @ w2.T * (activations > 0)
            return [
                batch.T @ d_hidden + decay * w1,
                d_hidden.sum(0),
                activations.T @ d_out + decay * w2,
                d_out.sum(0),
            ]

        minimize_with_adam(self._layers, compute_gradients, steps, rate=0.01)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._forward(self._standardised(inputs.astype(np.float64)))[1]

    def _standardised(self, inputs: np.ndarray) -> np.ndarray:
        return (inputs - self._centre) / self._spread

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self._layers
        activations = np.maximum(inputs @ w1 + b1, 0)
        return activations, activations @ w2 + b2

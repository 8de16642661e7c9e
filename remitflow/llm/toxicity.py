"""A toxicity classifier trained to avoid identity-term bias.

The model is a logistic regression on capped counts of words, word stems and bigrams. Frequently targeted groups
appear mostly in toxic examples, so a naive model learns to treat their identity terms as toxic. Counterfactual logit
pairing (Garg et al., 2019) prevents that: each labelled sentence with an identity term is paired with the same
sentence about another group, and the squared difference of the two logits is added to the loss.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.llm.blocks import (
    TokenBatch,
    combine_hashes,
    lists,
    map_text_blocks,
    concat_ranges,
    sanitized_text,
    iter_row_blocks,
)
from remitflow.llm.learning import (
    minimize_with_adam,
    sample_labelled_documents,
    sigmoid,
)
from remitflow.sources.scratch import materialize

# Identity terms, grouped so that the terms in each tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "nonbinary",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "mexicans",
        "refugees",
    ),
    ("autistic", "blind", "deaf", "disabled", "elderly"),
    ("boy", "girl", "man", "woman"),
    ("boys", "gays", "girls", "lesbians", "men", "women"),
    ("female", "male"),
)
STEM_LENGTHS = (3, 4, 5, 6, 7)
# A feature may occur once by chance, so its second and third occurrences also count. Further ones add no evidence.
MAX_COUNTED_REPEATS = 3
_SENTENCE_END = r"[.!?\n]+"


def extract_text_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every lowercased word, stem and bigram, and the index of its source text."""
    tokens = TokenBatch([text.lower() for text in texts], str.isalnum)
    words = tokens.hashes()
    text_indices = tokens.owners
    bigrams = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    features = [
        (words, text_indices),
        (combine_hashes(words[bigrams], words[bigrams + 1]), text_indices[bigrams]),
    ]
    for length in STEM_LENGTHS:
        stem_indices = np.flatnonzero(tokens.lengths >= length)
        features.append(
            (~tokens.beginnings(stem_indices, length), text_indices[stem_indices])
        )
    hashes, text_indices = map(np.concatenate, zip(*features))
    return hashes.view(np.int64), text_indices


class FeatureVocabulary:
    """The selected features, indexed from 0, with a likelihood-ratio statistic for each one's link to toxicity."""

    def __init__(self, hashes: np.ndarray, evidence: np.ndarray):
        self._hashes = pd.Index(hashes)
        self.count, self.evidence = len(hashes), evidence

    def present(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text's counted occurrences as ``feature_id * MAX_COUNTED_REPEATS + occurrence_index``."""
        hashes, text_indices = extract_text_features(texts)
        feature_ids = self._hashes.get_indexer(hashes)
        hits = np.flatnonzero(feature_ids >= 0)
        starts, counts = np.unique(
            text_indices[hits] << 32 | feature_ids[hits] * MAX_COUNTED_REPEATS,
            return_counts=True,
        )
        packed_keys = concat_ranges(starts, np.minimum(counts, MAX_COUNTED_REPEATS))
        return lists(
            packed_keys.astype(np.int32),
            np.searchsorted(packed_keys, np.arange(len(texts) + 1) << 32),
        )


class SparseCountMatrix:
    """A sparse matrix of feature counts, built from a list of encoded occurrences per row."""

    def __init__(self, rows: pa.Array | pa.ChunkedArray, width: int):
        self._rows = pc.list_parent_indices(rows).to_numpy()
        self._columns = pc.list_flatten(rows).to_numpy() // MAX_COUNTED_REPEATS
        self._height, self._width = len(rows), width

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, vector[self._columns], self._height)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, vector[self._rows], self._width)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression with non-negative weights, so adding benign text cannot mask toxic content."""

    cues: FeatureVocabulary
    weights: np.ndarray
    bias: float

    def predict(self, texts: Sequence[str]) -> pa.Array:
        return pa.array(
            sigmoid(
                SparseCountMatrix(self.cues.present(texts), self.cues.count).times(
                    self.weights
                )
                + self.bias
            )
        )


class IdentitySwapper:
    """Generates counterfactual sentences by swapping identity terms."""

    def __init__(self, terms: Sequence[Sequence[str]]):
        self._others = {
            term: [other for other in group if other != term]
            for group in terms
            for term in group
        }
        self._mention = rf"(?:^|[^\pL\pN])(?:{'|'.join(map(re.escape, self._others))})(?:$|[^\pL\pN])"

    def mentions(self, texts: pa.Array) -> list[str]:
        """Return the lowercased sentences that contain an identity term."""
        matching_texts = texts.filter(
            pc.match_substring_regex(texts, self._mention, ignore_case=True)
        )
        sentences = pc.split_pattern_regex(
            pc.utf8_lower(matching_texts), _SENTENCE_END
        ).flatten()
        return sentences.filter(
            pc.match_substring_regex(sentences, self._mention)
        ).to_pylist()

    def swapped(self, sentence: str) -> str:
        """Replace each identity term with another from its group, chosen deterministically by the sentence's hash."""
        sentence_hash = zlib.crc32(sentence.encode())

        def replace_term(match: re.Match) -> str:
            candidates = self._others.get(match[0]) or [match[0]]
            return candidates[sentence_hash % len(candidates)]

        return re.sub(r"[^\W_]+", replace_term, sentence)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_features: int = 8192,
    min_evidence: float = 12.0,
    pairing: float = 1.0,
    l1_penalty: float = 5.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on the full text of up to ``max_examples`` documents listed in ``labels`` (doc_id, label; 1 is toxic).

    Spark counts all features in the sample and selects the ``max_features`` most associated with the toxic class,
    requiring a likelihood-ratio statistic of at least ``min_evidence``. Only encoded occurrences of those features
    are collected to the driver, for the examples and for up to ``max_examples`` distinct swap effects. ``pairing``
    weights the mean counterfactual penalty relative to the mean loss. Each feature's L1 coefficient is
    ``l1_penalty`` divided by its statistic, in units of one example's loss, so a strongly supported feature can flag
    a text on its own while spurious correlations keep a weight of zero.

    Null labels are skipped, and null text is treated as empty. If either class is missing, no features are selected
    and every text gets the same score: near 0, unless all examples are toxic.
    """
    sample_df = sample_labelled_documents(docs, labels, max_examples)
    sample_df = materialize(
        sample_df.select(
            "doc_id", sanitized_text(), (F.col("label") == 1).alias("toxic"), "weight"
        )
    )
    vocab = _select_features(sample_df, max_features, min_evidence)
    features_df = sample_df.select(
        "doc_id",
        "toxic",
        "weight",
        map_text_blocks(vocab.present, "array<int>").alias("cues"),
    )
    swaps_df = _compute_swap_effects(sample_df, vocab, IdentitySwapper(identity_terms))
    swaps_df = swaps_df.orderBy(F.desc("count"), "lost", "gained").limit(max_examples)
    return _fit_model(
        vocab,
        features_df.toArrow().sort_by("doc_id"),
        swaps_df.toArrow(),
        pairing,
        l1_penalty,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score) with the probability that each row's full text is toxic, without a shuffle.

    Null and empty texts get the model's minimum score, as does any text with no matching features. Identical texts
    get identical scores. Null ids and duplicate rows get no special handling, and empty input returns no rows.
    """
    return docs.select("doc_id", _score(model).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows that score below the threshold, with all their columns."""
    return docs.where(_score(model) < threshold)


def _score(model: ToxicityModel) -> Column:
    return map_text_blocks(model.predict, "double")


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency in toxic and in clean texts, per block."""
    for block in iter_row_blocks(batches):
        hashes, text_indices = extract_text_features(block["text"].to_pylist())
        codes, features = pd.factorize(hashes)
        packed_keys = pd.unique(text_indices << 32 | codes)
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[packed_keys >> 32]
        counts = np.bincount(
            2 * packed_keys.astype(np.int32) + is_toxic, minlength=2 * len(features)
        )
        yield pa.record_batch(
            {"feature": features, "toxic": counts[1::2], "clean": counts[::2]}
        )


def _select_features(
    sample_df: DataFrame, max_features: int, min_evidence: float
) -> FeatureVocabulary:
    # Long texts have more features, so the prior is the toxic fraction of bytes rather than of documents.
    bytes_by_class = dict(
        sample_df.groupBy("toxic").agg(F.sum(F.octet_length("text") + 1)).collect()
    )
    if len(bytes_by_class) < 2:
        return FeatureVocabulary(np.zeros(0, np.int64), np.zeros(0))
    prior = bytes_by_class[True] / sum(bytes_by_class.values())

    partial_df = sample_df.select("text", "toxic").mapInArrow(
        _count_features, "feature long, toxic long, clean long"
    )
    counts_df = partial_df.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def g_test_term(observed: Column, expected_share: float) -> Column:
        return (
            2
            * observed
            * F.log(F.greatest(observed, F.lit(1)) / ((toxic + clean) * expected_share))
        )

    evidence = g_test_term(toxic, prior) + g_test_term(clean, 1 - prior)
    candidates_df = counts_df.where(
        (toxic / prior > 3 * clean / (1 - prior)) & (evidence >= min_evidence)
    )
    top_df = (
        candidates_df.select("feature", evidence.alias("evidence"))
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
    )
    return FeatureVocabulary(
        *(column.to_numpy() for column in top_df.toArrow().columns)
    )


def _compute_swap_effects(
    sample_df: DataFrame, vocab: FeatureVocabulary, swapper: IdentitySwapper
) -> DataFrame:
    """Return (lost, gained, count): sentence counts by the features that an identity swap removes and adds."""

    def build_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches):
            if sentences := swapper.mentions(block["text"]):
                swapped = [swapper.swapped(sentence) for sentence in sentences]
                yield pa.record_batch(
                    {
                        "before": vocab.present(sentences),
                        "after": vocab.present(swapped),
                    }
                )

    pairs_df = sample_df.select("text").mapInArrow(
        build_pairs, "before array<int>, after array<int>"
    )
    lost = F.array_except("before", "after")
    gained = F.array_except("after", "before")
    return pairs_df.groupBy(lost.alias("lost"), gained.alias("gained")).count()


def _fit_model(
    vocab: FeatureVocabulary,
    examples: pa.Table,
    swaps: pa.Table,
    pairing: float,
    l1_penalty: float,
) -> ToxicityModel:
    features = SparseCountMatrix(examples["cues"], vocab.count)
    labels = examples["toxic"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    sample_weights = sample_weights * len(examples) / max(sample_weights.sum(), 1)
    lost = SparseCountMatrix(swaps["lost"], vocab.count)
    gained = SparseCountMatrix(swaps["gained"], vocab.count)
    sentence_counts = swaps["count"].to_numpy()
    pair_weights = (
        pairing * len(examples) * sentence_counts / max(sentence_counts.sum(), 1)
    )
    # Parameterize the weights as squares to keep them non-negative and make the L1 penalty smooth.
    sqrt_weights = np.full(vocab.count, 0.3)
    bias = np.full(1, -4.0)

    def compute_gradients() -> list[np.ndarray]:
        weights = sqrt_weights**2
        errors = sample_weights * (sigmoid(features.times(weights) + bias) - labels)
        pair_grads = 2 * pair_weights * (lost.times(weights) - gained.times(weights))
        weight_grads = (
            features.transposed_times(errors)
            + lost.transposed_times(pair_grads)
            - gained.transposed_times(pair_grads)
        )
        return [
            2 * sqrt_weights * (weight_grads + l1_penalty / vocab.evidence),
            errors.sum(keepdims=True),
        ]

    minimize_with_adam([sqrt_weights, bias], compute_gradients, steps=500, rate=0.1)
    return ToxicityModel(vocab, sqrt_weights**2, float(bias[0]))

"""Hierarchical language identification: predict the language family, then the language within it.

Features are hashed character n-grams of each word. One-vs-rest linear support vector machines (SVMs) select the
family, and one-vs-one SVMs vote on the language within it. Each pairwise SVM is trained on just its two languages,
so its weights focus on the few features that distinguish them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.llm.blocks import CodePointBatch, map_text_blocks
from remitflow.llm.learning import fit_temperature, sample_labelled_documents, softmax

UNDETERMINED = "und"
BUCKET_BITS = 12

# ISO 639-1 codes by language family. Each unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ps", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}


def extract_ngram_features(texts: Sequence[str]) -> np.ndarray:
    """Return the square roots of each text's relative character 1- to 4-gram frequencies.

    Each row is a unit vector, or all zeros if the text has no letters.
    """
    characters = CodePointBatch(texts)
    codes = np.pad(
        characters.mapped(
            lambda char: ord(char.lower()[0]) * char.isalpha(), np.uint32
        ),
        (0, 2),
    )
    n_chars = characters.bounds[-1]
    n_bins = len(texts) << BUCKET_BITS
    first, second, third = (codes[shift : shift + n_chars] > 0 for shift in range(3))
    row_offsets = np.repeat(
        np.arange(len(texts)) << BUCKET_BITS, np.diff(characters.bounds)
    )
    counts = np.zeros(n_bins)
    hashes = np.ones(n_chars, np.uint32)
    # An n-gram may start or end with a word separator, but never spans multiple words or texts.
    for shift, within_word in enumerate(
        (first, first | second, second, second & third)
    ):
        hashes = (
            (hashes ^ (hashes >> 15)) + codes[shift : shift + n_chars]
        ) * np.uint32(0x9E3779B1)
        counts += np.bincount(
            row_offsets + (hashes >> (32 - BUCKET_BITS)), within_word, n_bins
        )
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float = 1.0, epochs: int = 15
) -> np.ndarray:
    """Fit a linear SVM without an intercept by dual coordinate descent (Hsieh et al., 2008) and return its weights.

    Feature rows must be unit vectors. ``labels`` is 1 or -1 for the two classes, and 0 for rows to exclude.
    """
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for row in rng.permutation(np.flatnonzero(labels)):
            dual = min(
                max(duals[row] + 1 - labels[row] * (features[row] @ weights), 0), cost
            )
            if dual != duals[row]:
                weights += np.float32((dual - duals[row]) * labels[row]) * features[row]
                duals[row] = dual
    return weights


class OneVsRestClassifier:
    """One-vs-rest SVM classifier that predicts the class (0 to n-1) with the largest margin."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        svm_weights = [
            fit_svm(features, np.where(labels == class_id, 1, -1))
            for class_id in range(labels.max() + 1)
        ]
        self.weights = np.stack(svm_weights, axis=1)
        self._temperature = fit_temperature(features @ self.weights, labels)

    def choose(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class and its probability."""
        probabilities = softmax(features @ self.weights / self._temperature)
        return probabilities.argmax(axis=1), probabilities.max(axis=1)


class OneVsOneClassifier:
    """One-vs-one SVM classifier that predicts a class (0 to n-1) by voting. Training ignores rows labelled -1."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self._count = labels.max() + 1
        self.machines = {
            (positive, negative): fit_svm(
                features, (labels == positive) * 1 - (labels == negative)
            )
            for positive, negative in combinations(range(self._count), 2)
        }
        is_labelled = labels >= 0
        self._temperature = fit_temperature(
            self._duels(features).min(axis=2)[is_labelled], labels[is_labelled]
        )

    def choose(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class and its probability, breaking ties by the highest minimum margin."""
        margins = self._duels(features)
        probabilities = softmax(margins.min(axis=2) / self._temperature)
        predictions = ((margins > 0).sum(axis=2) + probabilities / 2).argmax(axis=1)
        return predictions, probabilities[np.arange(len(predictions)), predictions]

    def _duels(self, features: np.ndarray) -> np.ndarray:
        margins = np.zeros((len(features), self._count, self._count))
        for (positive, negative), weights in self.machines.items():
            margins[:, positive, negative] = features @ weights
        return margins - margins.transpose(0, 2, 1)


@dataclass(frozen=True)
class LanguageModel:
    """Language codes grouped by family, a family classifier, and one language classifier per family."""

    languages: Sequence[Sequence[str]] = ()
    between: OneVsRestClassifier | None = None
    within: Sequence[OneVsOneClassifier] = ()

    def predict(self, texts: Sequence[str]) -> pa.StructArray:
        features = extract_ngram_features(texts)
        codes = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            family_ids, family_probs = self.between.choose(features)
            family_ids[~features.any(axis=1)] = -1
            for family_id, (languages, classifier) in enumerate(
                zip(self.languages, self.within)
            ):
                mask = family_ids == family_id
                lang_ids, lang_probs = classifier.choose(features[mask])
                codes[mask], scores[mask] = (
                    np.array(languages, object)[lang_ids],
                    family_probs[mask] * lang_probs,
                )
        return pa.StructArray.from_arrays(
            [pa.array(codes, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 3000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train on the full text of at most ``max_examples`` documents listed in ``labels`` (doc_id, label).

    Each example takes 8 KB regardless of text length. Null labels and texts without letters are skipped. If no
    training examples remain, the model is empty and predicts 'und' for every text.
    """

    def serialize_features(texts: list[str]) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in extract_ngram_features(texts).astype(np.float16)],
            pa.binary(),
        )

    sample = sample_labelled_documents(docs, labels, max_examples).filter(
        F.col("text").rlike(r"\p{L}")
    )
    examples = sorted(
        sample.select(
            "doc_id",
            "label",
            map_text_blocks(serialize_features, "binary").alias("features"),
        ).collect()
    )
    if not examples:
        return LanguageModel()
    features = np.stack(
        [np.frombuffer(example.features, np.float16) for example in examples],
        dtype=np.float32,
    )
    targets = [example.label for example in examples]

    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    codes_by_family: dict[str, list[str]] = {}
    for code in sorted(set(targets)):
        codes_by_family.setdefault(family_by_code.get(code, code), []).append(code)
    languages = list(codes_by_family.values())
    lang_ids = np.array(
        [
            [codes.index(code) if code in codes else -1 for code in targets]
            for codes in languages
        ]
    )
    lang_classifiers = [
        OneVsOneClassifier(features, class_ids) for class_ids in lang_ids
    ]
    return LanguageModel(
        languages,
        OneVsRestClassifier(features, lang_ids.argmax(axis=0)),
        lang_classifiers,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score) for every row, based only on its full text. Does not shuffle.

    The score is P(family) * P(language | family). Texts that are null, empty or contain no letters are labelled
    'und' with score 0. Exact ties resolve to the first code in alphabetical order. Null ids and duplicate rows
    get no special handling. Empty input returns an empty result.
    """
    return docs.select("doc_id", _predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` (default: all trained languages) that score at least ``min_score``.

    Texts without letters are dropped. If the model is empty, the input is returned unchanged.
    """
    if not model.languages:
        return docs
    languages = (
        [code for family in model.languages for code in family]
        if languages is None
        else list(languages)
    )
    prediction = _predict_language(model)
    return docs.filter(
        prediction.lang_pred.isin(languages) & (prediction.score >= min_score)
    )


def _predict_language(model: LanguageModel) -> Column:
    return map_text_blocks(model.predict, "struct<lang_pred: string, score: double>")

"""Licence notice detection with a positional index of rare words, using only built-in Spark functions.

The first pass over the corpus computes the inverse document frequency (IDF) of every template word. The rarest words
in a template's key phrases become its anchors. The second pass finds the anchor words in each document, subtracts
their template offsets from their positions and intersects the results. This leaves a few candidate start positions
to verify against the template. Key phrases are mandatory, so choosing anchors from them causes no false negatives.

The index is embedded in the query plan, and its size depends only on the templates. No text is shuffled.
"""

import json
import math
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.llm.documents import text_or_empty

# After lowercasing, a word is a sequence of a-z, digits and non-ASCII characters.
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The Kelvin sign is the only non-ASCII character that lowercases to ASCII, so replace it with a kappa first.
_KELVIN = "\N{KELVIN SIGN}"
_KAPPA = "\N{GREEK SMALL LETTER KAPPA}"


class LicenseTemplate(NamedTuple):
    """The text of a licence notice, with each mandatory key phrase in braces."""

    label: str
    wording: str


# Standard notices and opening sentences of common licences.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, {and/or distribute} this software for {any purpose}",
    ),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use} in {source and binary forms}, with or without modification",
    ),
    LicenseTemplate("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    LicenseTemplate(
        "gpl-2.0", "licensed under the {GNU General Public License}, {version 2}"
    ),
    LicenseTemplate(
        "gpl-3.0", "licensed under the {GNU General Public License}, {version 3}"
    ),
    LicenseTemplate(
        "gpl-2.0",
        "{GNU General Public License} as published by the Free Software Foundation, {version 2}",
    ),
    LicenseTemplate(
        "gpl-3.0",
        "{GNU General Public License} as published by the Free Software Foundation, {version 3}",
    ),
    LicenseTemplate("lgpl", "under the GNU {Lesser General Public License}"),
    LicenseTemplate("agpl", "under the GNU {Affero General Public License}"),
    LicenseTemplate("mpl", "the {Mozilla Public License}"),
    LicenseTemplate("epl", "the {Eclipse Public License}"),
    LicenseTemplate(
        "unlicense",
        "This is free and {unencumbered software} released into the {public domain}",
    ),
    LicenseTemplate("cc0", "{CC0 1.0} Universal"),
    LicenseTemplate("cc-by", "under {CC BY 4.0}"),
    LicenseTemplate("cc-by-sa", "under {CC BY-SA}"),
    LicenseTemplate("cc-by-nc", "under {CC BY-NC}"),
    LicenseTemplate("cc-by-nd", "under {CC BY-ND}"),
    LicenseTemplate("cc-by", "{Creative Commons Attribution 4.0} International"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
)

_POSTINGS_SCHEMA = "array<struct<word: string, place: int, idf: double>>"
_INDEX_SCHEMA = f"""array<struct<
    template: int, label: string, anchors: {_POSTINGS_SCHEMA}, phrases: array<{_POSTINGS_SCHEMA}>, words: {_POSTINGS_SCHEMA}, weight: double
>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = NOTICE_TEMPLATES,
    anchors: int = 2,
    slack: int = 2,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return (doc_id, n_words, matches) for every row, where each match is (template, label, start, coverage).

    A template matches at each occurrence of its rarest key phrase if its other key phrases are within ``slack`` words
    of their expected positions and ``coverage`` is at least ``min_coverage``. Coverage is the IDF-weighted fraction of
    template words found within the same tolerance. ``template`` is an index into ``templates``. ``start`` is a 0-based
    word offset, negative if the text begins mid-notice. All matches are reported regardless of text length.

    Null and empty texts have no words or matches. Rows are scanned independently, regardless of id or duplicates.
    IDF ties resolve to the earlier word. Empty input returns an empty result.
    """
    vocabulary = sorted(
        {word for template in templates for word in _split_words(template.wording)}
    )
    lowercased = F.lower(F.replace(text_or_empty(), F.lit(_KELVIN), F.lit(_KAPPA)))
    tokenized = docs.select(
        "doc_id",
        F.array_remove(F.split(lowercased, _WORD_SEPARATOR_PATTERN), "").alias("words"),
    )
    idf = _compute_idf(tokenized, vocabulary)
    entries = [
        _build_index_entry(template_id, template, idf, anchors)
        for template_id, template in enumerate(templates)
    ]
    index = F.from_json(F.lit(json.dumps(entries)), _INDEX_SCHEMA)

    anchor_words = sorted(
        {anchor["word"] for entry in entries for anchor in entry["anchors"]}
    )
    anchor_positions = F.array_compact(
        F.transform("words", lambda word, pos: F.when(word.isin(anchor_words), pos))
    )
    candidate_entries = F.when(F.size("rare_places") > 0, index).otherwise(F.array())
    matches = F.flatten(
        F.transform(candidate_entries, lambda entry: _matches(entry, slack))
    )
    return tokenized.withColumn("rare_places", anchor_positions).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.filter(matches, lambda match: match.coverage >= min_coverage).alias(
            "matches"
        ),
    )


def _split_words(text: str) -> list[str]:
    return [
        word
        for word in re.split(
            _WORD_SEPARATOR_PATTERN, text.replace(_KELVIN, _KAPPA).lower()
        )
        if word
    ]


def _compute_idf(tokenized: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    matched_words = F.array_distinct(
        F.filter("words", lambda word: word.isin(vocabulary))
    )
    doc_freq = dict(
        tokenized.select(F.explode(matched_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    n_docs = tokenized.count()
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freq.get(word, 0)))
        for word in vocabulary
    }


def _build_index_entry(
    template_id: int, template: LicenseTemplate, idf: Mapping[str, float], anchors: int
) -> dict:
    """Build a template's postings. Key phrases are sorted by their rarest word, and anchors come from the first."""
    words, phrases = [], []
    for segment_index, segment in enumerate(re.split("[{}]", template.wording)):
        indexed_words = enumerate(_split_words(segment), len(words))
        postings = [
            {"word": word, "place": pos, "idf": idf[word]}
            for pos, word in indexed_words
        ]
        words += postings
        if segment_index % 2 and postings:
            phrases.append(postings)
    if not phrases:
        raise ValueError(
            f"a template needs a key phrase in braces: {template.wording!r}"
        )
    phrases.sort(key=lambda phrase: -max(posting["idf"] for posting in phrase))
    return {
        "template": template_id,
        "label": template.label,
        "anchors": sorted(phrases[0], key=lambda posting: -posting["idf"])[:anchors],
        "phrases": phrases,
        "words": words,
        "weight": sum(posting["idf"] for posting in words),
    }


def _matches(entry: Column, slack: int) -> Column:
    """Return the verified matches of one template in the current row, each with its coverage."""
    shifts = F.lit(list(range(-slack, slack + 1)))

    def find_candidate_starts(anchor: Column) -> Column:
        positions = F.filter(
            "rare_places", lambda pos: F.get("words", pos) == anchor.word
        )
        return F.transform(positions, lambda pos: pos - anchor.place)

    def has_word_at(posting: Column, start: Column) -> Column:
        return F.get("words", start + posting.place).eqNullSafe(posting.word)

    def has_phrase_at(phrase: Column, start: Column) -> Column:
        return F.forall(phrase, lambda posting: has_word_at(posting, start))

    def has_key_phrases(start: Column) -> Column:
        within_slack = F.forall(
            entry.phrases,
            lambda phrase: F.exists(
                shifts, lambda shift: has_phrase_at(phrase, start + shift)
            ),
        )
        return has_phrase_at(entry.phrases[0], start) & within_slack

    def build_match(start: Column) -> Column:
        missing = F.filter(
            entry.words,
            lambda posting: ~F.exists(
                shifts, lambda shift: has_word_at(posting, start + shift)
            ),
        )
        coverage = (
            1
            - F.aggregate(
                missing, F.lit(0.0), lambda total, posting: total + posting.idf
            )
            / entry.weight
        )
        fields = {
            "template": entry.template,
            "label": entry.label,
            "start": start.cast("long"),
            "coverage": coverage,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    starts_per_anchor = F.transform(entry.anchors, find_candidate_starts)
    starts = F.aggregate(
        starts_per_anchor, find_candidate_starts(entry.anchors[0]), F.array_intersect
    )
    return F.transform(F.filter(starts, has_key_phrases), build_match)

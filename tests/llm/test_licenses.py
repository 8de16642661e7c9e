"""Tests for the license scanner against a brute-force phrase search. All texts are synthetic."""

import random
import re

import pytest

from remitflow.llm import queries
from remitflow.llm.licenses import NOTICE_TEMPLATES, LicenseTemplate, scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, fetch_sql_rows

LICENSE_PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def brute_force_license_matches(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    positions = range(len(words))
    mentions = [
        (pos, name)
        for name, phrase in LICENSE_PHRASES.items()
        for pos in positions
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in mentions]
    names = ",".join(sorted({name for _, name in mentions}))
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        names,
    )


def matches(spark, texts, **options):
    return [
        row.matches
        for row in sorted(
            scan_licenses(documents(spark, enumerate(texts)), **options).collect()
        )
    ]


def test_finds_every_license_mention(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "MIT",
        "mit",
        "MİT",
        "License",
        "licenses",
        "Apache",
        "general public",
        "é",
        "\N{KELVIN SIGN}",
        "2",
    ]
    separators = [" ", " ", "_", "\n-", "", "\N{NO-BREAK SPACE}"]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(30))
        for _ in range(200)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, f"{LONG_TEXT} mit license", "MIT License " * 20_000], 100),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.document_licenses(spark, str(tmp_path)).drop("labels", "score")
    assert_same_rows(
        result_df,
        [(doc_id, *brute_force_license_matches(text)) for doc_id, text in rows],
    )


def test_each_template_matches_its_own_text_with_full_coverage(spark):
    for i, doc_matches in enumerate(
        matches(
            spark, [f"two words {template.wording}" for template in NOTICE_TEMPLATES]
        )
    ):
        assert (i, NOTICE_TEMPLATES[i].label, 2, 1.0) in doc_matches


def test_key_phrases_are_required_and_other_words_only_affect_coverage(spark):
    template = LicenseTemplate(
        "demo", "This file is shared under the {Zebra Terms}, edition {7 b}, as it is"
    )
    texts = [
        "This file is given under the Zebra Terms, final edition 7-B, as it is",
        "This file is shared under the Zebra Terms, edition 8 b, as it is",
        "This file is shared under the Zebra Rules, edition 7 b, as it is",
        "Zebra Terms 7 b",
    ]
    (reworded_match,), *other_matches = matches(spark, texts, templates=[template])
    assert reworded_match.start == 0 and 0.85 < reworded_match.coverage < 1
    assert other_matches == [[], [], []]


def test_rare_words_contribute_more_to_coverage(spark):
    texts = ["common zebra", "zebra rare", *["common"] * 20]
    results = matches(
        spark,
        texts,
        templates=[LicenseTemplate("demo", "common {zebra} rare")],
        min_coverage=0,
    )
    assert results[0][0].coverage < results[1][0].coverage


def test_accepts_empty_input_and_rejects_template_without_key_phrase(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(documents(spark, []), [LicenseTemplate("demo", "no braces")])


def test_query_matches_reference_sql_and_adds_labels(spark, small_dir):
    results = queries.document_licenses(spark, small_dir).collect()
    assert_same_rows(
        [row[:6] for row in results],
        fetch_sql_rows(small_dir, queries.LICENSE_MENTIONS_SQL),
    )
    assert {row.labels for row in results} >= {
        "",
        "mit",
        "gpl,gpl-3.0",
        "apache,apache-2.0",
        "cc-by-nc",
    }
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in results
    )

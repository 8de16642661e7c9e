"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

import itertools
import re

import pytest

from remitflow.llm import queries, url_filter
from remitflow.llm.url_filter import RULE_SCHEMA, classify_urls
from tests.compare import assert_same_rows
from tests.llm.corpus import fetch_sql_rows, with_conflicting_columns
from tests.samples import create_df

HOSTS = [
    "example.org",
    "A.b.EXAMPLE.org",
    "notexample.org",
    "org",
    "example.org:80",
    "x.com",
    "İ.com",
    "",
    ".org",
]
PATHS = [
    "",
    "/",
    "/es",
    "/es/",
    "/ES/1",
    "/en/1",
    "/en/12?x=/es/",
    "/de/#top",
    "?/de/",
    "/fr/\nhttp://com/de/",
]
URLS = [f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)]
URLS += [
    None,
    "",
    "example.org/es/",
    "://org/",
    f"http://{'a.' * 50_000}com/de/{'b/' * 50_000}",
]


def apply_url_rules(spark, pages, rules, **options):
    pages = create_df(
        spark,
        [dict(zip(("page_id", "url"), page)) for page in pages],
        "page_id long, url string",
    )
    rules = create_df(
        spark,
        [dict(zip(("host", "path", "verdict"), rule)) for rule in rules],
        RULE_SCHEMA,
    )
    return classify_urls(with_conflicting_columns(pages), rules, **options)


def brute_force_url_match(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = host_and_path.partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + rest
    matching_rules = [
        (rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, url_filter.MAX_BROADCAST_BYTES])
def test_longest_matching_rule_takes_precedence(
    spark, monkeypatch, settings, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pages = [*zip(itertools.cycle([1, 2, None]), URLS)] * 2
    expected = [
        (page_id, *brute_force_url_match(url, queries.URL_RULES))
        for page_id, url in pages
    ]
    assert_same_rows(apply_url_rules(spark, pages, queries.URL_RULES), expected)


def test_hash_prefix_collision_is_not_a_match(spark):
    rules = [(f"site{i}.net", "/", "block") for i in range(0, 1000, 2)]
    pages = [(i, f"http://www.site{i}.net/") for i in range(1000)]
    verdicts_df = apply_url_rules(spark, pages, rules, prefix_bytes=1).select(
        "page_id", "verdict"
    )
    assert_same_rows(
        verdicts_df, [(i, "allow" if i % 2 else "block") for i in range(1000)]
    )


def test_resolves_ties_to_block_and_handles_null_rule_fields(spark):
    rules = [
        ("a.net", "/", "allow"),
        ("net", "/xy", "block"),
        ("B.net", None, "allow"),
        (None, "/", "allow"),
    ]
    pages = enumerate(["http://a.net/xy", "http://b.net", "http://c.net/"])
    verdicts_df = apply_url_rules(
        spark, pages, [*rules, *rules, ("c.net", "/", None)], default="block"
    )
    assert_same_rows(
        verdicts_df.drop("host", "path"),
        [(0, "net/xy", "block"), (1, "b.net", "allow"), (2, None, "block")],
    )


def test_handles_empty_pages_and_empty_rules(spark):
    assert apply_url_rules(spark, [], queries.URL_RULES).isEmpty()
    assert_same_rows(
        apply_url_rules(spark, [(1, "x://a/b")], []), [(1, "a", "/b", None, "allow")]
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.page_verdicts(spark, small_dir),
        fetch_sql_rows(small_dir, queries.PAGE_VERDICTS_SQL),
    )

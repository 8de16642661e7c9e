"""Allowing and blocking URLs by host and path, in built-in functions only.

A rule is an expression such as ``example.org/en/``. Each URL is expanded into the host suffixes and path prefixes
that could equal a rule, which turns matching into an equi-join. The join key is the first four bytes of an
expression's SHA-256; the few rows that find a partner are then confirmed by the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.text import ascii_lower
from remitflow.operators.joins import join_summary

RULE_SCHEMA = "host string, path string, verdict string"
MAX_BROADCAST_BYTES = 64 << 20
_BYTES_BESIDE_A_RULE = 100
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` has a host, a path and the verdict 'allow' or 'block'. A rule fits its host and all subdomains, if
    the URL's path starts with the rule's. The longest fitting rule wins, and 'block' among equally long ones.
    Without one, ``rule`` is null and the verdict is ``default``.

    The host is all between the first '://' and the next '/', '?' or '#', with A-Z in lower case; the path runs on
    to '?' or '#'. Both are empty for a URL that is null or lacks '://'. Null and repeated ids, and repeated rows,
    are each judged by their own URL. A rule without host or verdict is ignored; one without a path fits all paths.
    However long a URL is, it has at most as many expressions as the rules have shapes. No pages give no rows.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be from 1 to 7")
    url = F.coalesce(F.col("url"), F.lit(""))
    urls = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    rules = _normalize_rules(rules)
    outline = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("label_counts"),
        F.collect_set(F.length("path")).alias("path_lengths"),
        F.coalesce(
            F.sum(F.octet_length("rule") + _BYTES_BESIDE_A_RULE), F.lit(0)
        ).alias("size"),
    ).first()

    listed = _with_hash_columns(
        rules.select("rule", "verdict").distinct(), "rule", prefix_bytes
    )
    if outline.size <= MAX_BROADCAST_BYTES:
        listed = F.broadcast(listed)
    expanded = urls.withColumn(
        "expression",
        F.explode(
            _build_lookup_expressions(outline.label_counts, outline.path_lengths)
        ),
    )
    hits = (
        _with_hash_columns(expanded, "expression", prefix_bytes)
        .drop("expression")
        .join(listed, "prefix")
    )

    precedence = F.struct(
        F.length("rule"), F.col("verdict") == "block", "rule", "verdict"
    )
    confirmed = F.when(F.col("expression_digest") == F.col("rule_digest"), precedence)
    winners = hits.groupBy(*urls.columns).agg(F.max(confirmed).alias("winner"))
    return join_summary(urls, winners, urls.columns, "left").select(
        *urls.columns,
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = F.regexp_replace(F.coalesce(F.col("path"), F.lit("")), "^(?=[^/])", "/")
    usable = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
    return usable.select(
        host.alias("host"),
        path.alias("path"),
        F.concat(host, path).alias("rule"),
        "verdict",
    )


def _build_lookup_expressions(
    label_counts: list[int], path_lengths: list[int]
) -> Column:
    """Every suffix of the host joined to every prefix of the path, at the sizes that some rule has."""
    hosts = F.transform(
        F.lit(label_counts).cast("array<int>"),
        lambda labels: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -labels
        ),
    )
    paths = F.transform(
        F.lit(path_lengths).cast("array<int>"),
        lambda length: F.left(F.col("path"), length),
    )
    joined = F.transform(
        hosts, lambda host: F.transform(paths, lambda path: F.concat(host, path))
    )
    return F.array_distinct(F.flatten(joined))


def _with_hash_columns(rows: DataFrame, column: str, prefix_bytes: int) -> DataFrame:
    digest = F.sha2(column, 256)
    prefix = F.conv(F.substring(digest, 1, 2 * prefix_bytes), 16, 10).cast("long")
    return rows.withColumns({"prefix": prefix, f"{column}_digest": F.unhex(digest)})

"""Exact deduplication with skew-safe salted aggregation, using only built-in functions.

A first pass computes a digest of every text. Texts with a unique digest have no duplicates and skip further
processing. The rest are aggregated in three steps, each grouping by both the digest and the full text:

1. each task reduces its own rows to one representative per text;
2. these are merged by digest and salt, where the salt is derived from the partition id;
3. the per-salt results, at most ``salts`` per text, are merged.

Even for a text with billions of duplicates, the rows shuffled to one task are bounded by the number of salts
or of tasks per salt. Different texts with colliding digests are never merged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow.llm.documents import DocumentSelection, row_key, text_or_empty
from remitflow.operators.joins import join_summary, semi_join, anti_join
from remitflow.sources.scratch import materialize

Digest = Callable[[Column], Column]
NUM_SALTS = 256


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text as lowercase hex."""
    return F.sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Digest = sha256
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, digest) for every row, marking the largest id per text as kept.

    Texts of any length are compared in full without normalization, and null equals empty. Null ids sort lowest.
    Every occurrence of a repeated row is counted and returned, each with the same result. Empty input
    produces empty output.
    """
    fingerprints = _compute_fingerprints(docs, digest)
    candidates = (
        _select_duplicate_candidates(fingerprints)
        .inside(docs)
        .select("doc_id", *_content_columns(digest))
    )
    aggregated = _aggregate_duplicates(
        candidates.withColumn("winner", F.col("doc_id")), salts
    )
    # Keep the text only where it is needed to resolve a digest collision.
    collision_text = F.when(
        F.count("*").over(Window.partitionBy("digest")) > 1, F.col("text")
    ).alias("text")
    groups = materialize(
        aggregated.select("digest", collision_text, "winner", "copies"), "copies"
    )

    doc_digests = fingerprints.drop("row_key")
    annotated = doc_digests.join(
        groups.filter(F.col("text").isNull()).drop("text"), "digest", "left"
    )
    collisions = groups.filter(F.col("text").isNotNull())
    if not collisions.isEmpty():
        matched_by_text = join_summary(candidates, collisions, ["digest", "text"]).drop(
            "text"
        )
        annotated = anti_join(annotated, collisions, ["digest"]).unionByName(
            matched_by_text
        )

    keep_id = F.coalesce("winner", "doc_id")
    return annotated.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Digest = sha256
) -> DataFrame:
    """Return one full row per text, as chosen by ``find_exact_duplicates``. Ties on id are broken arbitrarily."""
    candidates = _select_duplicate_candidates(_compute_fingerprints(docs, digest))
    # Empty the struct's text to avoid shuffling it twice, while still distinguishing null from empty.
    row = F.struct("*").withField("text", F.substring("text", 1, 0))
    aggregated = _aggregate_duplicates(
        candidates.inside(docs).select(
            "doc_id", *_content_columns(digest), row.alias("winner")
        ),
        salts,
    )
    restored_row = F.col("winner").withField("text", F.concat("winner.text", "text"))
    return candidates.outside(docs).union(
        aggregated.select(restored_row.alias("row")).select("row.*")
    )


def _content_columns(digest: Digest) -> list[Column]:
    return [digest(text_or_empty()).alias("digest"), text_or_empty().alias("text")]


def _compute_fingerprints(docs: DataFrame, digest: Digest) -> DataFrame:
    fingerprints = docs.select(
        "doc_id", row_key().alias("row_key"), digest(text_or_empty()).alias("digest")
    )
    return materialize(fingerprints, "digests")


def _select_duplicate_candidates(fingerprints: DataFrame) -> DocumentSelection:
    duplicate_digests = (
        fingerprints.groupBy("digest").count().filter(F.col("count") > 1)
    )
    return DocumentSelection(semi_join(fingerprints, duplicate_digests, ["digest"]))


def _aggregate_duplicates(candidates: DataFrame, salts: int) -> DataFrame:
    """Return, per digest and text, the row count (``copies``) and the ``winner`` of the row with the largest id."""

    def aggregate_by(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys, "text").agg(
            F.max("doc_id").alias("doc_id"),
            F.max_by("winner", F.struct("doc_id")).alias("winner"),
            F.sum("copies").alias("copies"),
        )

    # All rows in a partition share a salt, so the partial aggregation deduplicates them before the shuffle.
    salted = candidates.withColumns(
        {"salt": F.spark_partition_id() % salts, "copies": F.lit(1)}
    )
    return aggregate_by(
        aggregate_by(salted, "digest", "salt").repartition("digest"), "digest"
    )

"""Select documents from a corpus without shuffling the text of the other documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.sources.scratch import materialize_with_count

MAX_BROADCAST_ROWS = 1_000_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """Return a non-null 64-bit hash key that distinguishes rows sharing only an id or only a text."""
    return F.xxhash64("doc_id", text_or_empty())


def materialize_and_broadcast_if_small(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its row count allows. Assumes rows of a few dozen bytes."""
    materialized, row_count = materialize_with_count(df, label)
    return (
        F.broadcast(materialized) if row_count <= MAX_BROADCAST_ROWS else materialized
    )


class DocumentSelection:
    """A set of documents identified by ``doc_id`` and ``row_key``.

    A small set is broadcast and applied during the scan. A large set uses join keys that differ between
    duplicates of a text, which avoids the skew of sending a whole duplicate group to one task.
    """

    def __init__(self, members: DataFrame):
        self._members = materialize_and_broadcast_if_small(
            members.select("doc_id", "row_key").distinct(), "selection"
        )

    def inside(self, docs: DataFrame) -> DataFrame:
        """Return the rows in the selection, preserving all columns."""
        return self._join(docs, "left_semi")

    def outside(self, docs: DataFrame) -> DataFrame:
        """Return the rows not in the selection, preserving all columns."""
        return self._join(docs, "left_anti")

    def _join(self, docs: DataFrame, how: str) -> DataFrame:
        keyed_docs = docs.select(
            F.col("doc_id").alias("id"),
            row_key().alias("key"),
            F.struct("*").alias("row"),
        )
        join_condition = F.col("id").eqNullSafe(F.col("doc_id")) & (
            F.col("key") == F.col("row_key")
        )
        return keyed_docs.join(self._members, join_condition, how).select("row.*")

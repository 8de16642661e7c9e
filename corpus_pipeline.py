"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last only filter rows, preserving any
extra columns regardless of their names. Every stage processes texts of any length without truncation, treats null
text as empty, and returns an empty output for an empty input. Stages that run Python code limit the session's Arrow
batch size, because off-heap memory allocated by one stage is unavailable to the next.
"""

from pyspark.sql import DataFrame, SparkSession

from remitflow.llm import exact_dedup, jaccard_join, language, queries, toxicity
from remitflow.llm.blocks import limit_arrow_batch_size
from remitflow.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on their labels in ``data_dir``.

    Scoring depends only on the text, so null ids, ties and duplicates need no special handling. Empty text is
    treated as non-toxic. If no document is labelled toxic, all rows are kept.
    """
    limit_arrow_batch_size(spark)
    labels = queries.training_labels(queries.table(spark, data_dir, "labels"), "toxic")
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity_model(docs, labels), queries.TOXICITY_THRESHOLD
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are more than 50% likely to be in an undeclared language.

    Scoring depends only on the text, even for duplicate rows and rows with a null id or language. If no document
    declares a language, all rows are kept.
    """
    limit_arrow_batch_size(spark)
    return language.filter_by_language(
        docs, language.train_language_model(docs, queries.training_labels(docs, "lang"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id (nulls lowest). Identical rows are kept once."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.8.

    The row with the smallest id (nulls last) is kept. Identical rows are kept once.
    """
    limit_arrow_batch_size(spark)
    return jaccard_join.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences. Every row is packed, regardless of its id."""
    limit_arrow_batch_size(spark)
    return queries.packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result in the shared scratch directory."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs

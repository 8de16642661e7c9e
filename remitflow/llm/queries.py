"""Predefined queries that run the operators on a data directory with production parameters.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding). Where a result can be expressed in SQL, a DuckDB
reference query follows the function.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm import (
    exact_dedup,
    jaccard_join,
    language,
    licenses,
    neighbours,
    packing,
    quality,
    sentence_pieces,
    toxicity,
    url_filter,
)
from remitflow.llm.word_cache import resolve_tokenizer_path

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1

# Templates for counting every mention of these licences by name.
LICENSE_NAMES = (
    licenses.LicenseTemplate("mit", "{MIT License}"),
    licenses.LicenseTemplate("apache", "{Apache License}"),
    licenses.LicenseTemplate("gpl", "{General Public License}"),
)

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Flag the 25% of documents whose labels are excluded from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def training_labels(labelled: DataFrame, label_column: str) -> DataFrame:
    """Return (doc_id, label) for the documents that are not held out."""
    return labelled.filter(~held_out()).select(
        "doc_id", F.col(label_column).alias("label")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted to the declared languages of the training split."""
    docs = table(spark, data_dir, "documents")
    model = language.train_language_model(docs, training_labels(docs, "lang"))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence name mentions (base matches), all matched labels and highest coverage."""
    scanned = licenses.scan_licenses(
        table(spark, data_dir, "documents"), LICENSE_NAMES + licenses.NOTICE_TEMPLATES
    )
    name_matches = F.filter(
        "matches", lambda match: match.template < len(LICENSE_NAMES)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches.start).alias("first_word"),
        F.array_max(name_matches.start).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )


LICENSE_MENTIONS_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), named AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER later = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER later = 'public' AND lead(word, 2) OVER later = 'license' THEN 'gpl'
    END AS label
    FROM placed WINDOW later AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN (SELECT * FROM named WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id
"""


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. URLs that match no rule are allowed."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_structs))
        .toDF("host", "path", "verdict")
    )
    return url_filter.classify_urls(table(spark, data_dir, "pages"), rules)


PAGE_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))})
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic and flag those at or above ``TOXICITY_THRESHOLD``."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(
        docs, training_labels(table(spark, data_dir, "labels"), "toxic")
    )
    return _with_prediction(toxicity.score_toxicity(docs, model), TOXICITY_THRESHOLD)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality and flag those at or above ``QUALITY_THRESHOLD``."""
    docs = table(spark, data_dir, "documents")
    labels = training_labels(table(spark, data_dir, "labels"), "quality")
    model = quality.train_quality_model(docs, labels, quality.learn_word_vectors(docs))
    return _with_prediction(quality.score_quality(docs, model), QUALITY_THRESHOLD)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the size of its exact-duplicate group and the id of the document to keep."""
    return exact_dedup.find_exact_duplicates(
        table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and near-duplicate count, using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_join.jaccard_join(table(spark, data_dir, "documents"))


def document_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, its token count, and whether the ids decode to the original text."""
    docs = table(spark, data_dir, "documents")
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    encoded = sentence_pieces.encode_documents(docs, model_path, verify=True)
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each vector whose id is divisible by 100, excluding self-matches."""
    embeddings = table(spark, data_dir, "embeddings")
    return neighbours.build_index(embeddings).search(
        embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document chunk."""
    return packing_layout(table(spark, data_dir, "documents"), tokenizer_dir)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, replacing each chunk's token ids with a checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
    chunks = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack(chunks, SEQUENCE_LENGTH)


def _with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out(),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )

"""Payer entity resolution and graph analytics on payers and physicians."""

from pyspark.sql import DataFrame, SparkSession

from remitflow.analytics import network, payer_names
from remitflow.plans import sql_parts as sql
from remitflow.sources import datasets

_NAMED_PAYMENTS = r"""(
    SELECT * FROM (SELECT *, regexp_replace(lower(payer), '[^\p{L}\p{Nd}]', '', 'g') AS name FROM payments)
    WHERE name <> '')"""


def payer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer name variant with its canonical name and the total across all its variants."""
    return payer_names.find_spelling_variants(datasets.payments(spark, data_dir))


PAYER_NAME_VARIANTS_SQL = f"""
    WITH spelt AS (SELECT name, payer, count(*) AS cnt, sum(amount) AS total FROM {_NAMED_PAYMENTS} GROUP BY ALL)
    SELECT a.payer, a.cnt, first(b.payer ORDER BY b.cnt DESC, b.payer) AS canonical_payer, count(*) AS spellings,
        sum(b.total) AS group_total
    FROM spelt a JOIN spelt b USING (name) GROUP BY ALL"""


def payer_name_near_matches(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Find pairs of payer names with an edit distance of at most ``max_distance``."""
    return payer_names.find_fuzzy_matches(
        datasets.payments(spark, data_dir), max_distance
    )


def payer_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company name to its corporate family (a connected component of related companies)."""
    return payer_names.group_related_companies(datasets.records(spark, data_dir))


PAYER_FAMILIES_SQL = """
    WITH RECURSIVE reports AS (
        SELECT DISTINCT nullif(payer, '') AS payer, nullif(submitter, '') AS submitter, nullif(payer_id, '') AS payer_id
        FROM payment_records
    ), links AS (
        SELECT payer AS one, submitter AS other FROM reports
        UNION SELECT submitter, payer FROM reports
        UNION SELECT a.payer, b.payer FROM reports a JOIN reports b USING (payer_id)
    ), reached AS (
        SELECT one AS company_name, one AS relative FROM links WHERE one IS NOT NULL
        UNION SELECT company_name, other FROM reached JOIN links ON relative = one WHERE other IS NOT NULL
    )
    SELECT company_name, min(relative) AS family, count(DISTINCT relative) AS family_size FROM reached GROUP BY ALL"""


def payer_overlap_pairs(
    spark: SparkSession, data_dir: str, min_shared: int = 5
) -> DataFrame:
    """Find pairs of payers with at least ``min_shared`` physicians in common."""
    return network.find_payer_overlaps(datasets.payments(spark, data_dir), min_shared)


PAYER_OVERLAP_PAIRS_SQL = f"""
    WITH links AS (
        SELECT payer, physician_id, count(*) OVER (PARTITION BY payer) AS physicians
        FROM payments WHERE {sql.HAS_BOTH_PARTIES} GROUP BY payer, physician_id
    )
    SELECT a.payer AS payer_a, b.payer AS payer_b, count(*) AS shared, a.physicians AS physicians_a,
        b.physicians AS physicians_b, count(*) / (a.physicians + b.physicians - count(*)) AS overlap
    FROM links a JOIN links b ON a.physician_id = b.physician_id AND a.payer < b.payer
    GROUP BY a.payer, b.payer, a.physicians, b.physicians HAVING count(*) >= 5"""


def similar_physician_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an approximate nearest neighbor per physician, with payer-set Jaccard similarity of at least 0.5."""
    return network.find_similar_physicians(datasets.payments(spark, data_dir))


def payment_network_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute PageRank for physicians and payers in the payment graph."""
    return network.compute_payment_pagerank(
        datasets.payments(spark, data_dir), iterations
    )


def large_payment_core(
    spark: SparkSession, data_dir: str, threshold: float = 1000, k: int = 2
) -> DataFrame:
    """Return the physicians and payers in the k-core of the large-payment graph."""
    return network.core(datasets.payments(spark, data_dir), threshold, k)

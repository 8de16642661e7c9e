"""Listing and lookup queries on the payments table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from remitflow.analytics import lookups
from remitflow.jobs.file_load import load_files
from remitflow.jobs.index_benefit import compare_lookups
from remitflow.jobs.record_load import merge_records
from remitflow.operators.columns import union_with_label
from remitflow.plans import sql_parts as sql
from remitflow.sources import datasets
from remitflow.sources.index import SecondaryIndex
from remitflow.sources.payment_table import index_by_payer, query_payments
from remitflow.sources.scratch import materialize, scratch_folder
from remitflow.sources.topics import INGESTED_TOPICS, parse_topic_names
from remitflow.streaming.ingest import PaymentIngest


def payment_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, physician ID and amount of every payment."""
    return lookups.select_amounts(datasets.payments(spark, data_dir))


PAYMENT_AMOUNTS_SQL = "SELECT _id, physician_id, amount FROM payments"


def payments_over_2000(
    spark: SparkSession, data_dir: str, threshold: float = 2000
) -> DataFrame:
    """Return payments with an amount strictly greater than ``threshold``."""
    return lookups.filter_above_amount(datasets.payments(spark, data_dir), threshold)


PAYMENTS_OVER_2000_SQL = "SELECT * FROM payments WHERE amount > 2000"


def physician_key_prefix(
    spark: SparkSession, data_dir: str, prefix: str = lookups.DEFAULT_KEY_PREFIX
) -> DataFrame:
    """Return payments whose key starts with ``prefix``, typically a physician ID."""
    return lookups.with_key_prefix(datasets.payments(spark, data_dir), prefix)


PHYSICIAN_KEY_PREFIX_SQL = "SELECT _id, physician_id, physician_specialty, amount FROM payments WHERE _id LIKE '98485%'"


def physician_payments(
    spark: SparkSession, data_dir: str, physician_id: str = lookups.DEFAULT_PHYSICIAN_ID
) -> DataFrame:
    """Return all payments to the given physician."""
    return lookups.filter_by_physician(datasets.payments(spark, data_dir), physician_id)


PHYSICIAN_PAYMENTS_SQL = "SELECT * FROM payments WHERE physician_id = '214250'"


def february_key_wildcard(
    spark: SparkSession, data_dir: str, pattern: str = lookups.FEBRUARY_PATTERN
) -> DataFrame:
    """Filter payments by a wildcard key pattern. The default matches February and the second day of any month."""
    return lookups.with_key_pattern(datasets.payments(spark, data_dir), pattern)


FEBRUARY_KEY_WILDCARD_SQL = """
    SELECT _id, physician_id, physician_specialty, amount FROM payments WHERE contains(_id[2:], '02/')"""


def february_key_literal(
    spark: SparkSession, data_dir: str, month: str = lookups.FEBRUARY
) -> DataFrame:
    """Return payments for one month (February by default) using a literal substring match on the key."""
    return lookups.in_month(datasets.payments(spark, data_dir), month)


FEBRUARY_KEY_LITERAL_SQL = (
    "SELECT _id, amount FROM payments WHERE _id LIKE '%#_02/%' ESCAPE '#'"
)


def payer_payments(
    spark: SparkSession, data_dir: str, payer: str = lookups.DEFAULT_PAYER
) -> DataFrame:
    """Return all payments from the given payer, using the payer index if available."""
    return datasets.run_payments_query(
        spark, data_dir, partial(lookups.of_payer, payer=payer)
    )


PAYER_PAYMENTS_SQL = """
    SELECT _id, payer, amount, nature_of_payment FROM payments WHERE payer = 'Brelmoth Remedies Company'"""


def payer_name_search(
    spark: SparkSession, data_dir: str, text: str = lookups.PAYER_SEARCH_TERM
) -> DataFrame:
    """Return payments whose payer name contains ``text``."""
    return datasets.run_payments_query(
        spark, data_dir, partial(lookups.payer_contains, text=text)
    )


PAYER_NAME_SEARCH_SQL = (
    "SELECT _id, amount, payer FROM payments WHERE payer LIKE '%Dental%'"
)


def distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct payer names."""
    return datasets.run_payments_query(spark, data_dir, lookups.payer_names)


DISTINCT_PAYERS_SQL = "SELECT DISTINCT payer FROM payments"


def first_five_documents(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the first ``k`` payments ordered by key."""
    return lookups.get_first_by_key(datasets.payments(spark, data_dir), k)


FIRST_FIVE_DOCUMENTS_SQL = sql.ranking("SELECT * FROM payments", "_id", 5)


def payer_index_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index payments by payer and run the standard payer lookups against the stored index."""
    return lookups.payer_lookup_rows(_build_payer_index(spark, data_dir).read())


def _payer_lookups_sql(relation: str) -> str:
    return f"""
    WITH entries AS (SELECT payer, _id, amount, nature_of_payment FROM {relation})
    SELECT 'first_payer' AS lookup_name, * FROM entries WHERE payer = 'Brelmoth Remedies Company'
    UNION ALL SELECT 'second_payer', * FROM entries WHERE payer = 'Tavrosk Cardio Devices Inc.'
    UNION ALL SELECT 'contains', * FROM entries WHERE payer LIKE '%Dental%'
    UNION ALL SELECT DISTINCT 'distinct', payer, NULL::VARCHAR, NULL::DOUBLE, NULL::VARCHAR FROM entries"""


PAYER_INDEX_LOOKUPS_SQL = _payer_lookups_sql("payments")


def indexed_table_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run payer lookups on a copy of the payments table after each stage: indexing, streaming, file load and merge.

    The index is transparent to writers and lookups: writes update it and lookups use it automatically.
    """
    table = datasets.copy_payments_table(spark, data_dir)
    topics = datasets.topics(spark, data_dir)
    stages = {
        "indexed": partial(index_by_payer, table, scratch_folder(spark, "index")),
        "stream": PaymentIngest(
            topics,
            parse_topic_names(INGESTED_TOPICS),
            table,
            scratch_folder(spark, "ingest"),
        ).catch_up,
        "files": partial(load_files, datasets.lines(spark, data_dir), table),
        "records": partial(merge_records, datasets.records(spark, data_dir), table),
    }
    results = {}
    for stage, run_stage in stages.items():
        run_stage()
        results[stage] = materialize(
            query_payments(spark, table.location, lookups.payer_lookup_rows), "answers"
        )
    return union_with_label(results, "stage").select(
        "stage", *results["indexed"].columns
    )


INDEXED_TABLE_LOADS_SQL = f"""
    WITH streamed AS ({sql.upsert(sql.latest_messages("payments", "corrections"))}),
        loaded AS ({sql.upsert(sql.LAST_LOADED_RECORDS, "streamed")}),
        merged AS ({sql.upsert(sql.LATEST_RECORDS, "loaded")})
    SELECT 'indexed' AS stage, * FROM ({_payer_lookups_sql("payments")})
    UNION ALL SELECT 'stream', * FROM ({_payer_lookups_sql("streamed")})
    UNION ALL SELECT 'files', * FROM ({_payer_lookups_sql("loaded")})
    UNION ALL SELECT 'records', * FROM ({_payer_lookups_sql("merged")})"""


def payer_index_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark elapsed time and rows scanned for each payer lookup, with and without the index."""
    return compare_lookups(_build_payer_index(spark, data_dir))


def _build_payer_index(spark: SparkSession, data_dir: str) -> SecondaryIndex:
    return index_by_payer(
        datasets.copy_payments_table(spark, data_dir), scratch_folder(spark, "index")
    )

"""Audits of the archived messages."""

from pyspark.sql import DataFrame, SparkSession

from remitflow.analytics import stream_quality, versions
from remitflow.jobs.audits import quarantine_messages, record_change_feed
from remitflow.plans import sql_parts as sql
from remitflow.schemas import PAYMENT_COLUMNS, PAYMENT_VALUE_COLUMNS
from remitflow.sources import datasets
from remitflow.sources.scratch import output_folder
from remitflow.sources.topics import INGESTED_TOPICS, parse_topic_names


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, out: str | None = None, fail_fast: bool = False
) -> DataFrame:
    """Quarantine rejected or malformed messages and return each with its reason.

    Messages are written unchanged to ``out`` so that producers can fix them. With ``fail_fast``, the first
    rejected message raises an error instead.
    """
    return quarantine_messages(
        datasets.messages(spark, data_dir),
        output_folder(spark, out, "quarantine"),
        fail_fast,
    )


QUARANTINE_BAD_MESSAGES_SQL = f"""
    SELECT topic, partition_id, msg_offset,
        CASE WHEN ifnull(msg_value, '') = '' THEN 'empty'
            WHEN odd_quotes THEN 'odd_quotes'
            WHEN NOT accepted THEN 'too_short'
            WHEN lower(record_id) = 'record_id' THEN 'header'
            WHEN len(fields) <> 75 THEN 'field_count' END AS reason,
        accepted, msg_value
    FROM {sql.PARSED_MESSAGES} WHERE reason IS NOT NULL"""


def zeroed_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize amounts that the stream parser defaults to zero, by payer and cause."""
    return stream_quality.summarize_zeroed_amounts(datasets.messages(spark, data_dir))


ZEROED_AMOUNT_AUDIT_SQL = f"""
    SELECT payer,
        CASE WHEN regexp_full_match(bare, ' *') THEN 'empty'
            WHEN recovered IS NULL THEN 'text'
            ELSE 'quoted' END AS cause,
        count(*) AS messages, sum(recovered) AS recoverable_total
    FROM (
        SELECT payer, replace(fields[31], '"', '') AS bare, {sql.number("bare")} AS recovered
        FROM {sql.ACCEPTED_MESSAGES} WHERE ({sql.number("fields[31]")}) IS NULL
    ) GROUP BY ALL"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing offsets and late messages per topic partition."""
    return stream_quality.audit_offsets(datasets.messages(spark, data_dir))


TOPIC_OFFSET_AUDIT_SQL = """
    SELECT topic, partition_id, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        last_offset - first_offset + 1 - messages AS missing_offsets,
        count(*) FILTER (lateness > 60000000) AS late_messages, max(lateness) // 1000 AS max_late_ms
    FROM (
        SELECT *, epoch_us(max(published_at) OVER in_order) - epoch_us(published_at) AS lateness
        FROM payment_messages WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
    ) GROUP BY topic, partition_id"""


def _changed_columns_sql(columns: list[str]) -> str:
    """Build a SQL expression listing the columns that differ between aliases ``a`` and ``b``, comma-separated."""
    diff_exprs = ", ".join(
        f"if(a.{column} IS DISTINCT FROM b.{column}, '{column}', NULL)"
        for column in columns
    )
    return f"concat_ws(',', {diff_exprs})"


def upsert_change_feed(
    spark: SparkSession,
    data_dir: str,
    topics: str = INGESTED_TOPICS,
    out: str | None = None,
) -> DataFrame:
    """Build a change feed of the keys that ingesting the topics would insert, update or leave unchanged.

    The feed is written to ``out`` so that downstream systems can track changes without a full table scan.
    """
    messages_df = datasets.topics(spark, data_dir).read(parse_topic_names(topics))
    return record_change_feed(
        messages_df,
        datasets.payments(spark, data_dir),
        output_folder(spark, out, "changes"),
    )


UPSERT_CHANGE_FEED_SQL = f"""
    SELECT _id,
        CASE WHEN changed_fields IS NULL THEN 'insert'
            WHEN changed_fields = '' THEN 'unchanged'
            ELSE 'update' END AS change_kind,
        changed_fields, old_amount, new_amount
    FROM (
        SELECT a._id, if(b._id IS NULL, NULL, {_changed_columns_sql(sorted(PAYMENT_VALUE_COLUMNS))}) AS changed_fields,
            b.amount AS old_amount, a.amount AS new_amount
        FROM {sql.latest_messages("payments", "corrections")} a LEFT JOIN payments b ON a._id = b._id
    )"""


def payment_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each streamed payment with its validity interval (SCD Type 2)."""
    return versions.build_version_history(datasets.messages(spark, data_dir))


PAYMENT_VERSION_HISTORY_SQL = f"""
    WITH placed AS (
        SELECT *, (payer, amount, physician_specialty, nature_of_payment) AS content,
            row_number() OVER (ORDER BY published_at, topic, partition_id, msg_offset) AS place
        FROM {sql.ACCEPTED_MESSAGES}
    ), marked AS (
        SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY _id ORDER BY place) AS starts FROM placed
    ), numbered AS (
        SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY _id ORDER BY place))::INTEGER AS version_no FROM marked
    )
    SELECT _id, version_no, payer, amount, physician_specialty, nature_of_payment,
        timezone('UTC', min(published_at)) AS valid_from,
        lead(valid_from) OVER (PARTITION BY _id ORDER BY version_no) AS valid_to, count(*) AS messages
    FROM numbered GROUP BY _id, version_no, payer, amount, physician_specialty, nature_of_payment"""


def batch_stream_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input lines that batch and streaming ingestion would store differently."""
    return stream_quality.find_parsing_mismatches(datasets.lines(spark, data_dir))


BATCH_STREAM_DIFFERENCES_SQL = f"""
    SELECT file_id, line_no, a._id AS batch_key, b._id AS stream_key,
        CASE WHEN a._id IS NULL THEN 'batch_rejects'
            WHEN b._id IS NULL THEN 'stream_rejects'
            ELSE {_changed_columns_sql(list(PAYMENT_COLUMNS))} END AS difference
    FROM (SELECT * FROM {sql.VALIDATED_LINES} WHERE is_record AND problem IS NULL) a
    FULL JOIN (SELECT * FROM {sql.parse_by_position("payment_lines", "line_text")} WHERE line_no <> 1 AND accepted) b
        USING (file_id, line_no)
    WHERE difference <> ''"""

"""Pipelines that publish files to topics and ingest topics into the payments table."""

from pyspark.sql import DataFrame, SparkSession

from remitflow.analytics import lookups, rankings
from remitflow.jobs.file_load import load_files
from remitflow.jobs.publish import publish_lines
from remitflow.jobs.retire import RetiredPaymentArchive
from remitflow.jobs.together import run_concurrently
from remitflow.operators.messages import accepted_payments
from remitflow.plans import sql_parts as sql
from remitflow.schemas import MESSAGE_ID, PAYMENT_COLUMNS, PAYMENT_SOURCE_COLUMNS
from remitflow.sources import datasets
from remitflow.sources.payment_table import index_by_payer, scratch_payment_table
from remitflow.sources.scratch import scratch_folder
from remitflow.sources.topics import (
    CORRECTIONS_TOPIC,
    DEFAULT_TOPIC,
    INGESTED_TOPICS,
    FolderTopics,
    parse_topic_names,
)
from remitflow.streaming.ingest import PaymentIngest, backfill
from remitflow.streaming.rehearsal import crash_after_writing, create_batched_topics
from remitflow.streaming.standing import ContinuousQuery
from remitflow.streaming.tail import TopicTail


def publish_file_lines(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Publish the files' data lines to a new topic and read it from the earliest offset.

    Each non-header line becomes one message with a null key. Lines are left unparsed so that each
    consumer can apply its own validation rules.
    """
    return (
        _published(spark, data_dir, topic)
        .read([topic])
        .select("topic", "msg_key", "msg_value")
    )


PUBLISH_FILE_LINES_SQL = """
    SELECT 'payments' AS topic, NULL::VARCHAR AS msg_key, line_text AS msg_value
    FROM payment_lines WHERE line_no <> 1"""


def topic_tail(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Return every raw message in a topic with its micro-batch number and size."""
    return (
        TopicTail(
            datasets.topics(spark, data_dir), scratch_folder(spark, "tail"), topic
        )
        .catch_up()
        .read()
    )


def parse_message_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted messages into keyed payments by field position.

    Quoted commas are not treated as delimiters, invalid amounts default to 0.0, and duplicates are kept.
    """
    return accepted_payments(datasets.messages(spark, data_dir)).select(
        *MESSAGE_ID, "_id", *PAYMENT_SOURCE_COLUMNS
    )


PARSE_MESSAGE_LINES_SQL = f"""
    SELECT topic, partition_id, msg_offset, _id, physician_id, date_payment, record_id, payer, amount,
        physician_specialty, nature_of_payment
    FROM {sql.ACCEPTED_MESSAGES}"""


def stream_ingest_payments(
    spark: SparkSession, data_dir: str, topics: str = INGESTED_TOPICS
) -> DataFrame:
    """Ingest a comma-separated list of topics into a copy of the payments table and return it.

    The stream runs from the earliest offset until it catches up. The latest message per key, by timestamp
    and position, is upserted regardless of which batch it arrives in. Rejected messages are quarantined.
    """
    table = datasets.copy_payments_table(spark, data_dir)
    PaymentIngest(
        datasets.topics(spark, data_dir),
        parse_topic_names(topics),
        table,
        _create_job_folder(spark),
    ).catch_up()
    return table.read()


STREAM_INGEST_PAYMENTS_SQL = sql.upsert(sql.latest_messages("payments", "corrections"))


def stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an ingestion crash in the second of three batches, then restart from the checkpoint.

    Returns the table with the count of messages applied per key, which exposes lost or duplicated messages.
    """
    topic_names = [DEFAULT_TOPIC]
    job_dir = _create_job_folder(spark)
    topics = create_batched_topics(
        datasets.topics(spark, data_dir).read(topic_names), 3
    )
    table = scratch_payment_table(spark)
    crash_after_writing(
        PaymentIngest(topics, topic_names, table, job_dir), batch_number=1
    )
    latest_messages_df = (
        PaymentIngest(topics, topic_names, table, job_dir).catch_up().latest_messages()
    )
    return table.read().join(
        latest_messages_df.select("_id", "messages"), "_id", "left"
    )


STREAM_INGEST_RESTART_SQL = (
    f"SELECT {sql.PAYMENT_COLUMNS}, messages FROM {sql.latest_messages('payments')}"
)


def stream_ingest_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest topics, load files, then replay with a fresh checkpoint and return each row with its writer.

    The replay starts from the earliest offsets, so it overwrites the streamed rows that the file load updated.
    Keys that appear only in the files are preserved.
    """
    topics = datasets.topics(spark, data_dir)
    topic_names = parse_topic_names(INGESTED_TOPICS)
    table = scratch_payment_table(spark)
    PaymentIngest(topics, topic_names, table, _create_job_folder(spark)).catch_up()
    load_files(datasets.lines(spark, data_dir), table)
    PaymentIngest(topics, topic_names, table, _create_job_folder(spark)).catch_up()
    return table.read(provenance=True).select(*PAYMENT_COLUMNS, "written_by")


STREAM_INGEST_REPLAY_SQL = f"""
    WITH streamed AS (SELECT {sql.PAYMENT_COLUMNS} FROM {sql.latest_messages("payments", "corrections")})
    SELECT *, 'stream' AS written_by FROM streamed
    UNION ALL SELECT {sql.PAYMENT_COLUMNS}, 'file' FROM {sql.LAST_LOADED_RECORDS} ANTI JOIN streamed USING (_id)"""


def files_to_topic_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: publish the files, ingest the topic into a new table, and aggregate by nature of payment.

    This path skips file-level validation. Lines are parsed by field position, and the last line per key is kept.
    """
    table = scratch_payment_table(spark)
    PaymentIngest(
        _published(spark, data_dir, DEFAULT_TOPIC),
        [DEFAULT_TOPIC],
        table,
        _create_job_folder(spark),
    ).catch_up()
    return rankings.totals(table.read(), "nature_of_payment", rounded=True)


FILES_TO_TOPIC_TO_REPORT_SQL = f"""
    SELECT nature_of_payment, count(*) AS cnt, sum(round_even(amount, 0)) AS total
    FROM (
        SELECT * FROM {sql.parse_by_position("payment_lines", "line_text")} WHERE line_no <> 1 AND accepted
        QUALIFY row_number() OVER (PARTITION BY _id ORDER BY file_id DESC, line_no DESC) = 1
    ) GROUP BY ALL"""


def query_while_ingesting(
    spark: SparkSession, data_dir: str, batches: int = 3, show_values: bool = False
) -> DataFrame:
    """Ingest into a new table, run key and amount lookups after each batch, and return the final results.

    With ``show_values``, a concurrent consumer prints each batch's raw values and logs the message count.
    """
    topic_names = [DEFAULT_TOPIC]
    table = scratch_payment_table(spark)
    topics = create_batched_topics(
        datasets.topics(spark, data_dir).read(topic_names), batches
    )
    query = ContinuousQuery(table, lookups.key_and_amount_lookup_rows)
    jobs = [
        PaymentIngest(topics, topic_names, table, _create_job_folder(spark), [query])
    ]
    if show_values:
        jobs.append(TopicTail(topics, scratch_folder(spark, "tail"), show=print))
    run_concurrently(spark, *(job.catch_up for job in jobs))
    return query.answer


QUERY_WHILE_INGESTING_SQL = f"""
    WITH stored AS (SELECT {sql.PAYMENT_COLUMNS} FROM {sql.latest_messages("payments")})
    SELECT 'key_prefix' AS lookup_name, * FROM stored WHERE _id LIKE '98485%'
    UNION ALL SELECT 'over_2000', * FROM stored WHERE amount > 2000"""


def retire_rekeyed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a copy of the payments table, then archive rows whose key was superseded by a correction.

    Returns the union of the table and the archive. For archived rows, ``replaced_by`` holds the current key.
    """
    table = datasets.copy_payments_table(spark, data_dir)
    topic_names = parse_topic_names(INGESTED_TOPICS)
    ingest = PaymentIngest(
        datasets.topics(spark, data_dir), topic_names, table, _create_job_folder(spark)
    ).catch_up()
    archive = RetiredPaymentArchive(table, scratch_folder(spark, "retired"))
    archive.retire_rekeyed(ingest.latest_messages())
    return table.read().unionByName(archive.read(), allowMissingColumns=True)


RETIRE_REKEYED_PAYMENTS_SQL = f"""
    WITH current_keys AS (
        SELECT nullif(regexp_extract(_id, '_([0-9]+)$', 1), '') AS record, _id AS current_key
        FROM {sql.latest_messages("payments", "corrections")}
        QUALIFY row_number() OVER (PARTITION BY record ORDER BY {sql.LATEST_MESSAGE_FIRST}) = 1
    )
    SELECT {sql.PAYMENT_COLUMNS}, nullif(current_key, _id) AS replaced_by
    FROM ({STREAM_INGEST_PAYMENTS_SQL}) LEFT JOIN current_keys ON record = regexp_extract(_id, '_([0-9]+)$', 1)"""


def payer_index_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest corrections into an indexed copy of the payments table and return the updated payer index.

    The index shares the table's primary key, so changing a payment's payer leaves no stale entry.
    """
    table = datasets.copy_payments_table(spark, data_dir)
    index = index_by_payer(table, scratch_folder(spark, "index"))
    PaymentIngest(
        datasets.topics(spark, data_dir),
        [CORRECTIONS_TOPIC],
        table,
        _create_job_folder(spark),
    ).catch_up()
    return index.read()


PAYER_INDEX_UPKEEP_SQL = f"""
    SELECT payer, _id, amount, nature_of_payment FROM ({sql.upsert(sql.latest_messages("corrections"))})"""


def compact_table_by_key(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Backfill a copy of the payments table in batches, compact it, and return each row with its file name.

    Compaction drops superseded versions and writes files with disjoint key ranges, enabling data skipping.
    """
    table = datasets.copy_payments_table(spark, data_dir)
    backfill(datasets.messages(spark, data_dir), table, batches)
    table.compact()
    return table.read().select("*", "_metadata.file_name")


def _published(spark: SparkSession, data_dir: str, topic: str) -> FolderTopics:
    topics = FolderTopics(spark, scratch_folder(spark, "topics")).create()
    publish_lines(datasets.lines(spark, data_dir), topics, topic)
    return topics


def _create_job_folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "ingest")

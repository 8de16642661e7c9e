"""Streaming monitors, each run over the full message archive."""

from pyspark.sql import DataFrame, SparkSession

from remitflow.plans import sql_parts as sql
from remitflow.sources import datasets
from remitflow.sources.scratch import scratch_folder
from remitflow.streaming.alerts import LargePaymentAlerts
from remitflow.streaming.corrections import CorrectionMatches
from remitflow.streaming.health import WindowHealth
from remitflow.streaming.ingest import PaymentIngest
from remitflow.streaming.resends import ResendDeduplicator
from remitflow.streaming.revenue import PhysicianRevenue
from remitflow.streaming.sessions import PayerSessions
from remitflow.streaming.totals import NatureTotals


def stream_nature_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts and whole-dollar totals by nature of payment while ingesting all topics."""
    table = datasets.copy_payments_table(spark, data_dir)
    job_dir = scratch_folder(spark, "totals")
    totals = NatureTotals(table, f"{job_dir}/totals")
    PaymentIngest(
        datasets.topics(spark, data_dir), None, table, job_dir, [totals]
    ).catch_up()
    return totals.read()


STREAM_NATURE_TOTALS_SQL = f"""
    SELECT nature_of_payment, count(*) AS cnt, ifnull(sum(round_even(amount, 0)), 0) AS total
    FROM ({sql.upsert(sql.latest_messages())}) GROUP BY ALL"""


def stream_physician_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per physician from the latest version of each streamed payment."""
    return (
        PhysicianRevenue(
            datasets.topics(spark, data_dir), scratch_folder(spark, "revenue")
        )
        .catch_up()
        .read()
    )


STREAM_PHYSICIAN_REVENUE_SQL = f"""
    SELECT physician_id, count(*) AS cnt, sum(amount) AS revenue, max(amount) AS max_amount,
        timezone('UTC', max(published_at)) AS last_published_at
    FROM {sql.latest_messages()} GROUP BY ALL"""


def stream_window_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, rejects and zero amounts and sum payments per topic in 1-hour windows with a 15-minute slide."""
    return (
        WindowHealth(datasets.topics(spark, data_dir), scratch_folder(spark, "health"))
        .catch_up()
        .read()
    )


STREAM_WINDOW_HEALTH_SQL = f"""
    SELECT topic, quarter_hour - to_minutes(minutes_back) AS window_start, count(*) AS messages,
        count(*) FILTER (NOT accepted) AS rejected,
        count(*) FILTER (accepted AND amount = 0) AS zero_amounts,
        ifnull(sum(amount) FILTER (accepted), 0) AS total
    FROM (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', published_at)) AS quarter_hour,
            unnest([0, 15, 30, 45]) AS minutes_back
        FROM {sql.PARSED_MESSAGES}
    ) GROUP BY ALL"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by value within each day."""
    return (
        ResendDeduplicator(
            datasets.topics(spark, data_dir), scratch_folder(spark, "resends")
        )
        .catch_up()
        .read()
    )


STREAM_DROP_RESENDS_SQL = """
    SELECT timezone('UTC', published_at)::DATE AS published_day, msg_value, topic, partition_id, msg_offset
    FROM payment_messages WHERE msg_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY published_day, msg_value ORDER BY topic DESC, partition_id DESC, msg_offset DESC
    ) = 1"""


def stream_large_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each message with an amount of at least 10,000, enriched with physician payment history."""
    topics = datasets.topics(spark, data_dir)
    payments_table = datasets.copy_payments_table(spark, data_dir)
    return (
        LargePaymentAlerts(topics, payments_table, scratch_folder(spark, "alerts"))
        .catch_up()
        .read()
    )


STREAM_LARGE_PAYMENT_ALERTS_SQL = f"""
    SELECT topic, partition_id, msg_offset, m._id, m.physician_id, m.payer, m.amount,
        count(p._id) AS stored_cnt, max(p.amount) AS stored_max, count(*) FILTER (p.payer = m.payer) = 0 AS new_payer
    FROM {sql.ACCEPTED_MESSAGES} m LEFT JOIN payments p ON p.physician_id = nullif(m.physician_id, '')
    WHERE m.amount >= 10000
    GROUP BY ALL"""


def stream_payer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each payer's submissions using a 30-minute inactivity gap."""
    return (
        PayerSessions(
            datasets.topics(spark, data_dir), scratch_folder(spark, "sessions")
        )
        .catch_up()
        .read()
    )


STREAM_PAYER_SESSIONS_SQL = f"""
    WITH stamped AS (
        SELECT payer, timezone('UTC', published_at) AS stamp, amount FROM {sql.ACCEPTED_MESSAGES} WHERE payer <> ''
    ), paused AS (
        SELECT *, stamp - lag(stamp) OVER (PARTITION BY payer ORDER BY stamp) AS pause FROM stamped
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY payer ORDER BY stamp) AS n FROM paused
    )
    SELECT payer, min(stamp) AS first_at, max(stamp) AS last_at, count(*) AS messages, sum(amount) AS total
    FROM numbered GROUP BY payer, n"""


def stream_correction_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join corrections to payment messages from the preceding 48 hours on record ID."""
    return (
        CorrectionMatches(
            datasets.topics(spark, data_dir), scratch_folder(spark, "corrections")
        )
        .catch_up()
        .read()
    )


STREAM_CORRECTION_MATCHES_SQL = f"""
    WITH numbered AS (SELECT * FROM {sql.ACCEPTED_MESSAGES} WHERE regexp_full_match(record_id, '[0-9]+'))
    SELECT c.partition_id AS correction_partition, c.msg_offset AS correction_offset,
        o.partition_id AS original_partition, o.msg_offset AS original_offset, c.record_id,
        c.amount AS correction_amount, o.amount AS original_amount, c._id <> o._id AS key_changed
    FROM (SELECT * FROM numbered WHERE topic = 'corrections') c
    LEFT JOIN (SELECT * FROM numbered WHERE topic = 'payments') o
        ON o.record_id = c.record_id AND o.published_at BETWEEN c.published_at - INTERVAL 48 HOUR AND c.published_at"""

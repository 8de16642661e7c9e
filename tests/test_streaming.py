"""Streaming jobs produce the same result regardless of batch boundaries, arrival order and crashes."""

import logging
import random
import threading
import time
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from remitflow import schemas
from remitflow.jobs.file_load import load_files
from remitflow.jobs.index_benefit import measure_query_cost
from remitflow.jobs.retire import RetiredPaymentArchive
from remitflow.plans import monitors, sql_parts
from remitflow.sources import datasets
from remitflow.sources.keyed_table import KeyedTable
from remitflow.sources.payment_table import index_by_payer, scratch_payment_table
from remitflow.sources.tables import Table
from remitflow.sources.topics import FolderTopics, KafkaTopics, parse_topic_names
from remitflow.streaming.alerts import LargePaymentAlerts
from remitflow.streaming.corrections import CorrectionMatches
from remitflow.streaming.health import WindowHealth
from remitflow.streaming.ingest import PaymentIngest
from remitflow.streaming.job import JobInputMismatchError, request_stop
from remitflow.streaming.rehearsal import crash_after_writing
from remitflow.streaming.resends import ResendDeduplicator
from remitflow.streaming.revenue import PhysicianRevenue
from remitflow.streaming.sessions import PayerSessions
from remitflow.streaming.standing import ContinuousQuery
from remitflow.streaming.tail import TopicTail
from remitflow.streaming.totals import NatureTotals
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import (
    HEADER,
    START,
    csv_line,
    make_file_lines,
    create_df,
    message,
    make_payment,
    read_table,
)


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    """Limit shuffle partitions, since each has its own state stores that every batch must commit."""
    settings({"spark.sql.shuffle.partitions": 2})


def create_topics(spark, base_dir, *batches):
    topics = FolderTopics(spark, str(base_dir / "topics"), files_per_batch=1).create()
    for batch in batches:
        topics.restore(create_df(spark, batch, schemas.MESSAGE_SCHEMA).coalesce(1))
    return topics


@pytest.fixture(scope="module")
def shuffled(spark, awkward_dir, tmp_path_factory):
    """Topics with the edge-case messages in random order, split into four batches plus an empty one."""
    messages = read_table(awkward_dir, "payment_messages")
    random.Random(4).shuffle(messages)
    return create_topics(
        spark,
        tmp_path_factory.mktemp("shuffled"),
        *(messages[n::4] for n in range(4)),
        [],
    )


def crash_and_recover(job_factory):
    assert crash_after_writing(job_factory(), batch_number=1)
    return job_factory().catch_up()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (WindowHealth, monitors.STREAM_WINDOW_HEALTH_SQL),
        (PayerSessions, monitors.STREAM_PAYER_SESSIONS_SQL),
        (PhysicianRevenue, monitors.STREAM_PHYSICIAN_REVENUE_SQL),
        (CorrectionMatches, monitors.STREAM_CORRECTION_MATCHES_SQL),
    ],
    ids=["health", "sessions", "revenue", "corrections"],
)
def test_monitor_handles_out_of_order_messages_and_crash(
    shuffled, awkward_dir, tmp_path, job, statement
):
    assert_matches_sql(
        crash_and_recover(lambda: job(shuffled, str(tmp_path))).read(),
        awkward_dir,
        statement,
    )


def test_alerts_handle_out_of_order_messages_and_crash(
    spark, shuffled, awkward_dir, tmp_path
):
    payments = datasets.copy_payments_table(spark, awkward_dir)
    alerts = crash_and_recover(
        lambda: LargePaymentAlerts(shuffled, payments, str(tmp_path))
    )
    assert_matches_sql(
        alerts.read(), awkward_dir, monitors.STREAM_LARGE_PAYMENT_ALERTS_SQL
    )


def test_resends_are_deduplicated_across_batches_and_crash(
    shuffled, awkward_dir, tmp_path
):
    deduplicated_rows = collect_rows(
        crash_and_recover(lambda: ResendDeduplicator(shuffled, str(tmp_path))).read()
    )
    input_rows = {
        (
            row["published_at"].date(),
            row["msg_value"],
            *(row[name] for name in schemas.MESSAGE_ID),
        )
        for row in read_table(awkward_dir, "payment_messages")
        if row["msg_value"] is not None
    }
    assert set(deduplicated_rows) <= input_rows
    assert sorted(row[:2] for row in deduplicated_rows) == sorted(
        {row[:2] for row in input_rows}
    )


def test_ingest_and_derived_tables_handle_out_of_order_messages_and_crash(
    spark, shuffled, awkward_dir, tmp_path
):
    table = datasets.copy_payments_table(spark, awkward_dir)
    index = index_by_payer(table, f"{tmp_path}/index")
    totals = NatureTotals(table, f"{tmp_path}/totals")
    ingest = crash_and_recover(
        lambda: PaymentIngest(shuffled, None, table, str(tmp_path), [index, totals])
    )

    assert_matches_sql(
        table.read(), awkward_dir, sql_parts.upsert(sql_parts.latest_messages())
    )
    assert_matches_sql(totals.read(), awkward_dir, monitors.STREAM_NATURE_TOTALS_SQL)
    assert_same_rows(index.read(), table.read().select(*index.read().columns))
    rejected_sql = f"SELECT topic, partition_id, msg_offset, msg_value FROM {sql_parts.PARSED_MESSAGES} WHERE NOT accepted"
    assert_matches_sql(
        ingest.quarantine.read().drop("reason"), awkward_dir, rejected_sql
    )


@pytest.mark.parametrize("compacted", [False, True])
def test_last_write_wins_and_timestamp_order_applies_only_within_a_stream(
    spark, tmp_path, compacted
):
    table = scratch_payment_table(spark)
    index = index_by_payer(table, f"{tmp_path}/index")
    far_future_minutes = 74 * 365 * 24 * 60

    def ingest(job_dir, *events):
        messages = [
            message(csv_line(amount, record_id=record_id), 0, minutes)
            for record_id, amount, minutes in events
        ]
        return PaymentIngest(
            create_topics(spark, tmp_path, messages),
            None,
            table,
            f"{tmp_path}/{job_dir}",
        ).catch_up()

    def check_index_and_read_amounts():
        if compacted:
            table.compact()
            index.entries.compact()
        assert_same_rows(
            index.entries.read(), table.read().select(*index.entries.schema.names)
        )
        return {row._id[-1]: row.amount for row in table.read().collect()}

    ingest(
        "job",
        ("a", "1", far_future_minutes),
        ("b", "1", 10),
        ("c", "1", 10),
        ("d", "1", 10),
    )
    lines = make_file_lines(
        1, HEADER, *(csv_line("2", record_id=record_id) for record_id in "abc")
    )
    load_files(create_df(spark, lines, schemas.LINE_SCHEMA), table)
    assert check_index_and_read_amounts() == {"a": 2, "b": 2, "c": 2, "d": 1}

    resumed_job = ingest(
        "job", ("b", "3", 11), ("c", "4", 9), ("d", "4", 9), ("e", "5", 9)
    )
    assert check_index_and_read_amounts() == {"a": 2, "b": 3, "c": 2, "d": 1, "e": 5}
    assert [
        row.messages for row in resumed_job.latest_messages().orderBy("_id").collect()
    ] == [1, 2, 2, 2, 1]

    ingest("replay")
    assert check_index_and_read_amounts() == {"a": 1, "b": 3, "c": 1, "d": 1, "e": 5}


def test_job_dir_cannot_be_reused_with_different_topics_or_table(spark, tmp_path):
    topics = create_topics(spark, tmp_path)
    table = scratch_payment_table(spark)
    PaymentIngest(topics, ["a", "b"], table, str(tmp_path))
    PaymentIngest(topics, ["b", "a"], table, str(tmp_path))
    for inputs in (
        (topics, ["a"], table),
        (topics, ["a", "b"], scratch_payment_table(spark)),
        (create_topics(spark, tmp_path / "elsewhere"), ["a", "b"], table),
    ):
        with pytest.raises(JobInputMismatchError):
            PaymentIngest(*inputs, str(tmp_path))


def test_streaming_table_queries_are_efficient_without_maintenance(
    spark, tmp_path, settings
):
    settings({"spark.sql.maxMetadataStringLength": 10_000})
    messages = [
        message(csv_line(str(n), physician_id=f"{n:05}"), n) for n in range(10_000)
    ]
    table = scratch_payment_table(spark)
    topics = create_topics(
        spark, tmp_path, *(messages[batch::20] for batch in range(20))
    )
    PaymentIngest(topics, None, table, str(tmp_path)).catch_up()

    input_dirs = {path.rpartition("/")[0] for path in table.read().inputFiles()}
    row_count, largest_dir = max(
        (spark.read.parquet(path).count(), path.rpartition("/")[2])
        for path in input_dirs
    )
    plan = (
        table.read()
        .filter("amount > 2000")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    plan_prefix, _, plan_suffix = plan.partition(largest_dir)
    assert (
        row_count > 2 / 3 * len(messages)
        and largest_dir not in plan_suffix
        and "Exchange" not in plan_prefix
    )
    assert "GreaterThan(amount,2000.0)" in plan_suffix.splitlines()[0]
    lookup_cost = measure_query_cost(table.read().filter("_id LIKE '00042%'"))
    assert lookup_cost.matches == 1 and lookup_cost.rows_read < len(messages) / 2


def test_continuous_query_sees_each_batch_atomically(spark, tmp_path):
    batches = [
        [message(csv_line(amount, record_id=record_id), n) for record_id in "12"]
        for n, amount in enumerate("939")
    ]
    table = scratch_payment_table(spark)
    row_counts = []
    query = ContinuousQuery(table, lambda df: df.filter("amount > 5"))
    subscribers = [query, SimpleNamespace(sync=lambda: row_counts.append(query.rows))]
    PaymentIngest(
        create_topics(spark, tmp_path, *batches),
        None,
        table,
        str(tmp_path),
        subscribers,
    ).catch_up()
    assert row_counts == [2, 0, 2]


def test_retire_rekeyed_handles_interruption_and_reverted_key(
    spark, tmp_path, monkeypatch
):
    table = scratch_payment_table(spark)
    table.upsert(
        create_df(
            spark,
            [
                make_payment(1, physician_id="old"),
                make_payment("x", physician_id="old"),
            ],
        )
    )
    archive = RetiredPaymentArchive(table, f"{tmp_path}/archive")

    def ingest_corrections(physician_id, offset):
        corrections = [
            message(csv_line(physician_id=physician_id, record_id=record_id), offset)
            for record_id in "1x"
        ]
        return PaymentIngest(
            create_topics(spark, tmp_path, corrections), None, table, f"{tmp_path}/job"
        ).catch_up()

    messages_df = ingest_corrections("new", 0).latest_messages()
    with monkeypatch.context() as patch:
        patch.setattr(table, "apply_changes", lambda *_: None)
        archive.retire_rekeyed(messages_df)
    for _ in range(2):
        archive.retire_rekeyed(messages_df)
        assert collect_rows(archive.read().select("physician_id", "replaced_by")) == [
            ("old", "new_03/04/2023_1")
        ]
        assert table.read().count() == 3
    archive.retire_rekeyed(ingest_corrections("old", 1).latest_messages())
    assert collect_rows(archive.read().select("physician_id", "replaced_by")) == [
        ("new", "old_03/04/2023_1")
    ]
    assert table.read().count() == 3


@pytest.mark.parametrize("job", [ResendDeduplicator, CorrectionMatches])
def test_state_store_backed_monitors_do_not_scan_tables(
    spark, tmp_path, monkeypatch, job
):
    batches = (
        [message(csv_line(), 0, topic=topic)] for topic in ("payments", "corrections")
    )
    monitor = job(create_topics(spark, tmp_path, *batches), str(tmp_path))
    with monkeypatch.context() as patch:
        patch.delattr(Table, "_scan")
        monitor.catch_up()
    assert monitor.read().dropna().count() == 1


def test_batch_reads_only_sessions_near_its_event_times(spark, tmp_path, monkeypatch):
    initial_messages = [
        message(csv_line(payer=str(n % 300)), n, minutes=n) for n in range(30_000)
    ]
    job = PayerSessions(
        create_topics(spark, tmp_path, initial_messages), str(tmp_path)
    ).catch_up()
    rows_read, original_read = [], KeyedTable.read

    def instrumented_read(table, **kwargs):
        rows_read.append(measure_query_cost(original_read(table, **kwargs)).rows_read)
        return original_read(table, **kwargs)

    new_messages = [
        message(csv_line(payer=str(n)), n, minutes=30_100) for n in range(300)
    ]
    create_topics(
        spark, tmp_path, [*new_messages, message(csv_line(payer="0"), 0, minutes=1)]
    )
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "read", instrumented_read)
        job.catch_up()
    assert job.read().count() == 30_300 and 0 < sum(rows_read) < 5000


def test_revenue_is_recomputed_only_when_max_amount_decreases(
    spark, tmp_path, monkeypatch
):
    recompute_calls = []
    recompute = PhysicianRevenue._added_up
    monkeypatch.setattr(
        PhysicianRevenue,
        "_added_up",
        lambda *args: recompute_calls.append(1) or recompute(*args),
    )

    def run_batch(minutes, **amounts):
        messages = [
            message(csv_line(str(amount), record_id=record_id), 0, minutes)
            for record_id, amount in amounts.items()
        ]
        job = PhysicianRevenue(
            create_topics(spark, tmp_path, messages), str(tmp_path)
        ).catch_up()
        return *job.read().select("cnt", "revenue", "max_amount").first(), len(
            recompute_calls
        )

    assert run_batch(0, a=5, b=9) == (2, 14, 9, 0)
    assert run_batch(1, a=2, c=4) == (3, 15, 9, 0)
    assert run_batch(2, b=10) == (3, 16, 10, 0)
    assert run_batch(3, b=1) == (3, 7, 4, 1)


def test_default_trigger_interval_is_two_seconds(spark, tmp_path):
    job = TopicTail(create_topics(spark, tmp_path), str(tmp_path))
    trigger = job.start()._jsq.streamingQuery().trigger()
    job.stop()
    assert trigger.intervalMs() == 2000


def test_totals_recover_from_crash_between_table_write_and_sync(spark, tmp_path):
    class FailingSubscriber:
        def sync(self):
            raise InterruptedError

    topics = create_topics(spark, tmp_path, [message(csv_line("7"), 0)])
    table = scratch_payment_table(spark)
    totals = NatureTotals(table, f"{tmp_path}/totals")
    with pytest.raises(StreamingQueryException):
        PaymentIngest(
            topics, None, table, str(tmp_path), [FailingSubscriber(), totals]
        ).catch_up()
    PaymentIngest(topics, None, table, str(tmp_path), [totals]).catch_up()
    assert collect_rows(totals.read()) == [("Meal", 1, 7.0)]


@pytest.mark.parametrize("extreme", ["NaN", "Infinity", "1e300"])
def test_totals_recover_when_an_extreme_amount_is_corrected(spark, tmp_path, extreme):
    first_batch = [
        message(csv_line(extreme), 0),
        message(csv_line("5", record_id="2"), 1),
    ]
    topics = create_topics(
        spark,
        tmp_path,
        first_batch,
        [message(csv_line("2", nature_of_payment="Fee"), 2)],
    )
    table = scratch_payment_table(spark)
    totals = NatureTotals(table, f"{tmp_path}/totals")
    PaymentIngest(topics, None, table, str(tmp_path), [totals]).catch_up()
    assert_same_rows(totals.read(), [("Meal", 1, 5.0), ("Fee", 1, 2.0)])


def test_late_message_merges_two_sessions(spark, tmp_path):
    initial_messages = [
        message(csv_line("1"), 0, minutes=0),
        message(csv_line("2"), 1, minutes=60),
    ]
    job = PayerSessions(create_topics(spark, tmp_path, initial_messages), str(tmp_path))
    assert job.catch_up().read().count() == 2
    create_topics(spark, tmp_path, [message(csv_line("4"), 2, minutes=30)])
    assert collect_rows(job.catch_up().read().select("messages", "total")) == [(3, 7.0)]


def test_correction_can_reassign_key_to_another_physician(spark, tmp_path):
    original = message(csv_line("9", physician_id="1_2", date_payment="3"), 0)
    correction = message(csv_line("4", physician_id="1", date_payment="2_3"), 1)
    revenue = PhysicianRevenue(
        create_topics(spark, tmp_path, [original], [correction]), str(tmp_path)
    ).catch_up()
    assert collect_rows(revenue.read().drop("last_published_at")) == [
        ("1", 1, 4.0, 4.0)
    ]


def test_tail_delivers_and_counts_each_message_exactly_once(
    shuffled, awkward_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "remitflow")
    tail = crash_and_recover(lambda: TopicTail(shuffled, str(tmp_path)))
    expected_sql = "SELECT partition_id, msg_offset, msg_value FROM payment_messages WHERE topic = 'payments'"
    assert_matches_sql(
        tail.read().drop("batch_no", "batch_messages"), awkward_dir, expected_sql
    )
    batch_counts = Counter(
        collect_rows(tail.read().select("batch_no", "batch_messages"))
    )
    assert all(
        batch_size == row_count for (_, batch_size), row_count in batch_counts.items()
    )
    assert tail.total == batch_counts.total()
    assert sum("in all" in line for line in caplog.messages) == len(batch_counts) == 4


def test_ingest_logs_up_to_three_rows_per_batch(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "remitflow")
    first_batch = [message(csv_line(record_id=str(n)), n) for n in range(5)]
    topics = create_topics(
        spark, tmp_path, first_batch, [message(csv_line(), 5), message("junk", 6)]
    )
    PaymentIngest(topics, None, scratch_payment_table(spark), str(tmp_path)).catch_up()
    assert Counter(line[:7] for line in caplog.messages if "_id" in line) == {
        "batch 0": 3,
        "batch 1": 1,
    }


def test_fail_fast_stops_before_writing_the_batch(spark, tmp_path):
    topics = create_topics(
        spark, tmp_path, [message(csv_line(), 0), message("a,b,c", 1)]
    )
    table = scratch_payment_table(spark)
    with pytest.raises(
        StreamingQueryException, match=r"payments\[0\] offset 1: too_short"
    ):
        PaymentIngest(topics, None, table, str(tmp_path), fail_fast=True).catch_up()
    assert table.is_new()


@pytest.mark.parametrize("backlog", [0, 2])
def test_stop_finishes_current_batch_and_restart_processes_backlog(
    spark, tmp_path, backlog
):
    batch_started = threading.Event()
    completed_batches = []

    class SlowIngest(PaymentIngest):
        def process(self, batch_df, batch):
            batch_started.set()
            time.sleep(0.3)
            super().process(batch_df, batch)
            completed_batches.append(batch.number)

    topics = create_topics(
        spark,
        tmp_path,
        *([message(csv_line(record_id=str(n)), n)] for n in range(1 + backlog)),
    )
    job = SlowIngest(topics, None, scratch_payment_table(spark), str(tmp_path))
    query = job.start("100 milliseconds")
    assert batch_started.wait(60)
    job.stop()
    assert (
        not query.isActive
        and completed_batches == [0]
        and job.table.read().count() == 1
    )
    job.catch_up()
    assert (
        completed_batches == list(range(1 + backlog))
        and job.table.read().count() == 1 + backlog
    )


def test_stop_request_applies_only_to_current_run(spark, tmp_path):
    class StopRequestingIngest(PaymentIngest):
        def process(self, batch_df, batch):
            request_stop(spark, self.folder)
            super().process(batch_df, batch)

    table = scratch_payment_table(spark)
    for n in range(2):
        topics = create_topics(
            spark, tmp_path, [message(csv_line(record_id=str(n)), n)]
        )
        StopRequestingIngest(topics, None, table, str(tmp_path)).run()
        assert table.read().count() == n + 1
    with pytest.raises(FileNotFoundError):
        request_stop(spark, f"{tmp_path}/misspelt")


def test_republishing_appends_messages_with_higher_offsets(spark, tmp_path):
    topics = create_topics(spark, tmp_path)
    lines_df = create_df(spark, make_file_lines(1, "a", "b"), schemas.LINE_SCHEMA)
    topics.publish(lines_df, "payments")
    topics.publish(lines_df, "payments")
    messages = topics.read().orderBy(*schemas.MESSAGE_ORDER).collect()
    assert [row.msg_value for row in messages] == ["a", "b", "a", "b"]
    assert [row.msg_offset for row in messages] == sorted(
        {row.msg_offset for row in messages}
    )


def test_parse_topic_names():
    assert parse_topic_names("b, a,,b") == ["a", "b"]
    with pytest.raises(ValueError):
        parse_topic_names(" , ")


def test_kafka_source_uses_earliest_offsets_and_message_schema(spark):
    options = KafkaTopics(
        spark, "broker:9092", {"kafka.group.id": "audit"}
    ).read_options(["a", "b"])
    assert {
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "kafka.group.id": "audit",
    }.items() <= options.items()
    assert options["kafkaConsumer.pollTimeoutMs"] == "5000"
    record = {
        "key": None,
        "value": "é".encode(),
        "topic": "a",
        "partition": 2,
        "offset": 7,
        "timestamp": START,
    }
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = KafkaTopics.as_messages(create_df(spark, [record], schema))
    assert messages_df.schema == schemas.MESSAGE_SCHEMA
    assert_same_rows(
        messages_df,
        create_df(
            spark, [message("é", 7, topic="a", partition=2)], schemas.MESSAGE_SCHEMA
        ),
    )

"""Command-line interface: ``python -m remitflow COMMAND``. All paths default to locations under ``--lake``."""

import argparse
import inspect
import logging
import signal
import threading
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.jobs import json_reports, reports
from remitflow.jobs.file_load import load_good_lines, validate
from remitflow.jobs.index_benefit import compare_lookups
from remitflow.jobs.ledger import LoadLedger
from remitflow.jobs.publish import publish_lines
from remitflow.jobs.record_load import merge_records
from remitflow.jobs.retire import RetiredPaymentArchive
from remitflow.plans.catalog import (
    UnknownArgument,
    discover_plans,
    parse_plan_arguments,
)
from remitflow.schemas import PAYMENT_COLUMNS, RECORD_SCHEMA
from remitflow.session import build_session
from remitflow.sources.csv_files import FileCatalog, read_lines
from remitflow.sources.exports import MonthlyPartitions, write_json_documents
from remitflow.sources.index import SecondaryIndex
from remitflow.sources.keyed_table import KeyedTable
from remitflow.sources.payment_table import (
    create_payment_table,
    register_payments_view,
    query_payments,
    read_payments,
)
from remitflow.sources.scratch import is_one_machine, save
from remitflow.sources.tables import AppendTable, Table
from remitflow.sources.topics import (
    DEFAULT_TOPIC,
    INGESTED_TOPICS,
    FolderTopics,
    KafkaTopics,
    Topics,
    parse_topic_names,
)
from remitflow.streaming.alerts import LargePaymentAlerts
from remitflow.streaming.corrections import CorrectionMatches
from remitflow.streaming.health import WindowHealth
from remitflow.streaming.ingest import PaymentIngest
from remitflow.streaming.job import (
    DEFAULT_INTERVAL,
    MicroBatchJob,
    resolve_job_folder,
    job_inputs,
    request_stop,
)
from remitflow.streaming.resends import ResendDeduplicator
from remitflow.streaming.revenue import PhysicianRevenue
from remitflow.streaming.sessions import PayerSessions
from remitflow.streaming.tail import TopicTail
from remitflow.streaming.totals import NatureTotals

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_MONITORS = {
    "corrections": CorrectionMatches,
    "health": WindowHealth,
    "resends": ResendDeduplicator,
    "revenue": PhysicianRevenue,
    "sessions": PayerSessions,
}

_ARGUMENTS = {
    "--table": {"default": "LAKE/payments", "help": "the keyed table"},
    "--initial": {
        "help": "a table, or Parquet files, whose payments the table starts with"
    },
    "--files": {
        "default": "LAKE/deliveries",
        "help": "a CSV file, a folder of them or a glob",
    },
    "--catalog": {
        "default": "LAKE/files",
        "help": "the table that gives each delivered file its id",
    },
    "--ledger": {
        "default": "LAKE/ledger",
        "help": "the table of the files handled so far",
    },
    "--quarantine": {
        "default": "LAKE/bad_lines",
        "help": "the table of the lines set aside",
    },
    "--records": {
        "default": "LAKE/records",
        "help": "Parquet files with the 75 record columns",
    },
    "--archive": {"default": "LAKE/retired", "help": "the table of the retired rows"},
    "--topic": {"default": DEFAULT_TOPIC, "help": "the topic"},
    "--topics": {"default": INGESTED_TOPICS, "help": "the topics, separated by commas"},
    "--topic-folder": {
        "default": "LAKE/topics",
        "help": "the folder that holds the topics",
    },
    "--kafka": {
        "metavar": "BROKERS",
        "help": "use these Kafka brokers instead of the topic folder",
    },
    "--kafka-option": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "such as kafka.group.id=audit",
    },
    "--batch-limit": {
        "type": int,
        "help": "throttle: most files, or with Kafka messages, in one batch",
    },
    "--jobs": {
        "default": "LAKE/jobs",
        "help": "where each job keeps its checkpoint and outputs; a new folder replays",
    },
    "--interval": {
        "default": DEFAULT_INTERVAL,
        "help": "the time from one batch to the next",
    },
    "--once": {
        "action": "store_true",
        "help": "stop when the messages that are there now are done",
    },
    "--fail-fast": {
        "action": "store_true",
        "help": "fail at a rejected message instead of quarantining it",
    },
    "--quiet": {
        "action": "store_true",
        "help": "only count and store the values, without printing them",
    },
    "--keep-totals": {
        "metavar": "TOTALS",
        "help": "a table of totals per nature to update with each batch",
    },
    "--index": {"default": "LAKE/payments_index", "help": "the secondary index"},
    "--column": {"default": "payer", "help": "the indexed column"},
    "--min-change": {
        "type": float,
        "default": 0,
        "help": "only if the later writes are this share of the base",
    },
    "--where": {"default": "true", "help": "a condition in Spark SQL"},
    "--fields": {
        "default": ",".join(PAYMENT_COLUMNS),
        "help": "the fields, separated by commas",
    },
    "--limit": {"type": int, "help": "only so many, the first in key order"},
    "--month": {"help": "replace only this month, written yyyy-MM"},
    "--out": {"help": "a new folder for the output; by default one under LAKE/out"},
    "--folder": {"default": "LAKE/months", "help": "the folder that holds the months"},
    "monitor": {"choices": sorted(_MONITORS)},
    "job": {"help": "the name of the job's folder, such as ingest"},
    "statement": {"help": "Spark SQL in which the table is called payments"},
    "location": {"help": "a table, index, ledger, quarantine or monitor output"},
    "plan": {
        "choices": sorted(discover_plans()),
        "metavar": "plan",
        "help": "a name that the command 'plans' lists",
    },
    "data_dir": {
        "nargs": "?",
        "default": "LAKE/",
        "help": "a lake, or an archive of Parquet tables",
    },
    "--set": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "an argument of the plan, such as k=10",
    },
}
_FILES = ("--files", "--catalog")
_BROKER = ("--topic-folder", "--kafka", "--kafka-option", "--batch-limit")
_STREAM = (*_BROKER, "--jobs", "--interval", "--once")

_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _commands[name] = handler, arguments
        return handler

    return register


@command("create-table", "--table", "--initial")
def _create_table(spark: SparkSession, args: Namespace) -> None:
    """Create the keyed table. Required before any load or ingest."""
    create_payment_table(spark, args.table, args.initial)


@command("validate", *_FILES)
def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report which CSV files the strict load would accept."""
    files = _register_input_files(spark, args)
    return (
        files.select("file_id", "path")
        .join(validate(read_lines(files)).verdicts, "file_id")
        .orderBy("file_id")
    )


@command("load", *_FILES, "--table", "--out")
def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV files, rejecting any file with an invalid line, and report on the load."""
    table = KeyedTable(spark, args.table)
    return reports.run_load_report(
        read_lines(_register_input_files(spark, args)), table, _resolve_output_dir(args)
    ).orderBy("section", "rank")


@command("load-good-lines", *_FILES, "--table", "--quarantine")
def _load_good_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the valid lines of CSV files and quarantine the rest."""
    table = KeyedTable(spark, args.table)
    return (
        load_good_lines(
            read_lines(_register_input_files(spark, args)), table, args.quarantine
        )
        .groupBy("outcome")
        .count()
    )


@command("load-new", *_FILES, "--table", "--ledger")
def _load_new(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load the CSV files that no earlier run has processed."""
    ledger = LoadLedger(KeyedTable(spark, args.table), args.ledger)
    ledger.load_new(read_lines(ledger.pending(_register_input_files(spark, args))))
    return ledger.read().orderBy("file_id", ascending=False)


@command("merge-records", "--records", "--table")
def _merge_records(spark: SparkSession, args: Namespace) -> None:
    """Merge wide records into the table, keeping the latest publication of each key."""
    merge_records(
        spark.read.schema(RECORD_SCHEMA).parquet(args.records),
        KeyedTable(spark, args.table),
    )


@command("publish", *_FILES, "--topic", *_BROKER)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish every data line of CSV files to a topic."""
    publish_lines(
        read_lines(_register_input_files(spark, args)), _topics(spark, args), args.topic
    )


@command("tail", "--topic", "--quiet", *_STREAM)
def _tail(spark: SparkSession, args: Namespace) -> None:
    """Tail a topic: print and store raw values as they arrive, and count the messages per batch."""
    topics = _topics(spark, args)
    printer = None if args.quiet else partial(print, flush=True)
    _run_streaming_job(
        TopicTail(
            topics,
            _resolve_job_dir(args, f"tail-{args.topic}", topics, [args.topic]),
            args.topic,
            printer,
        ),
        args,
    )


@command("ingest", "--topics", "--table", "--fail-fast", "--keep-totals", *_STREAM)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Upsert payments from the topics into the table."""
    table = KeyedTable(spark, args.table)
    totals = [NatureTotals(table, args.keep_totals)] if args.keep_totals else []
    topics = _topics(spark, args)
    topic_names = parse_topic_names(args.topics)
    job_dir = _resolve_job_dir(args, "ingest", topics, topic_names, table)
    _run_streaming_job(
        PaymentIngest(topics, topic_names, table, job_dir, totals, args.fail_fast), args
    )


@command("retire", "--topics", "--table", "--archive", *_BROKER, "--jobs")
def _retire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process a stopped ingest job's backlog, then archive stale rows whose key was changed by a correction."""
    topics = _topics(spark, args)
    topic_names = parse_topic_names(args.topics)
    table = KeyedTable(spark, args.table)
    ingest = PaymentIngest(
        topics,
        topic_names,
        table,
        _resolve_job_dir(args, "ingest", topics, topic_names, table),
    ).catch_up()
    archive = RetiredPaymentArchive(table, args.archive)
    archive.retire_rekeyed(ingest.latest_messages())
    return archive.read()


@command("monitor", "monitor", *_STREAM)
def _monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming monitor on the topics."""
    topics = _topics(spark, args)
    topic_names = (
        parse_topic_names(INGESTED_TOPICS) if args.monitor == "corrections" else None
    )
    job = _MONITORS[args.monitor](
        topics, _resolve_job_dir(args, args.monitor, topics, topic_names)
    )
    _run_streaming_job(job, args)
    return job.read()


@command("alert", "--table", *_STREAM)
def _alert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Raise an alert for every large payment on the topics."""
    topics = _topics(spark, args)
    table = KeyedTable(spark, args.table)
    job = LargePaymentAlerts(
        topics, table, _resolve_job_dir(args, "alerts", topics, table=table)
    )
    _run_streaming_job(job, args)
    return job.read()


@command("stop", "job", "--jobs")
def _stop(spark: SparkSession, args: Namespace) -> None:
    """Request a graceful shutdown of a streaming job after its current batch."""
    request_stop(spark, f"{args.jobs}/{args.job}")


@command("report", "--table", "--out")
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the standard report queries and write their results."""
    return reports.run_query_report(
        spark, args.table, _resolve_output_dir(args)
    ).orderBy("section", "rank")


@command("search", "--table", "--out")
def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write large payments and February payments as JSON documents."""
    return json_reports.run_search_report(
        spark, args.table, _resolve_output_dir(args)
    ).select("search_name", "doc_json")


@command("top-specialties", "--table", "--out")
def _top_specialties(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the ten specialties with the highest totals as JSON lines."""
    return (
        json_reports.top_specialties(spark, args.table, _resolve_output_dir(args))
        .orderBy("rank")
        .select("doc_json")
    )


@command("find", "--table", "--where", "--fields", "--limit")
def _find(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the payments that match a filter as JSON documents."""
    query = partial(
        json_reports.find,
        condition=F.expr(args.where),
        fields=args.fields.split(","),
        limit=args.limit,
    )
    return query_payments(spark, args.table, query).select("doc_json")


@command("sql", "statement", "--table")
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against the payments at a location."""

    def run_statement(payments: DataFrame) -> DataFrame:
        register_payments_view(payments)
        return spark.sql(args.statement)

    # Index selection plans the statement twice, and Spark eagerly executes any statement that is not a query.
    if args.statement.lstrip().upper().startswith("SELECT"):
        return query_payments(spark, args.table, run_statement)
    return run_statement(read_payments(spark, args.table))


@command("show", "location")
def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show any table that a job has written."""
    table_class = KeyedTable if Table(spark, args.location).key else AppendTable
    return table_class(spark, args.location).read()


@command("index", "--table", "--column", "--index")
def _index(spark: SparkSession, args: Namespace) -> None:
    """Create a secondary index that is maintained on every write and used by queries automatically."""
    SecondaryIndex.create(KeyedTable(spark, args.table), args.index, args.column).sync()


@command("drop-index", "--table", "--index")
def _drop_index(spark: SparkSession, args: Namespace) -> None:
    """Unregister an index from the table so that its directory can be deleted."""
    KeyedTable(spark, args.table).drop_index(args.index)


@command("index-benefit", "--table", "--index")
def _index_benefit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Benchmark the payer lookups on the table and on its payer index."""
    return compare_lookups(SecondaryIndex(KeyedTable(spark, args.table), args.index))


@command("compact", "--table", "--min-change")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a keyed table or index into a few sorted files, and list its unused directories."""
    table = KeyedTable(spark, args.table)
    table.compact(args.min_change)
    for folder in table.unused_folders():
        log.info("unused: %s", folder)


@command("export-json", "--table", "--out")
def _export_json(spark: SparkSession, args: Namespace) -> None:
    """Export the table as JSON lines."""
    write_json_documents(read_payments(spark, args.table), _resolve_output_dir(args))


@command("export-months", "--table", "--folder", "--month")
def _export_months(spark: SparkSession, args: Namespace) -> None:
    """Export the table partitioned by month."""
    partitions = MonthlyPartitions(spark, args.folder)
    payments = read_payments(spark, args.table)
    if args.month:
        partitions.replace_month(payments, args.month)
    else:
        partitions.write(payments)


@command("run", "plan", "data_dir", "--set", "--out")
def _run_plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined plan on the lake or on an archive, and write its result as Parquet."""
    plan = discover_plans()[args.plan]
    return save(
        plan(
            spark,
            args.data_dir,
            **parse_plan_arguments(plan, _parse_key_value_pairs(args.set)),
        ),
        _resolve_output_dir(args),
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its result, and return the exit status."""
    args = _parse_args(argv)
    if args.command == "plans":
        for name, plan in sorted(discover_plans().items()):
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        spark = build_session(f"remitflow {args.command}")
        if args.uses_default_lake and not is_one_machine(spark):
            raise FileNotFoundError(
                "on a cluster, name a folder that all machines share with --lake"
            )
        result = _commands[args.command][0](spark, args)
    except (
        AnalysisException,
        FileNotFoundError,
        FileExistsError,
        UnknownArgument,
    ) as error:
        # Log only the first line, as Spark appends the full query plan to its error messages.
        log.error("%s", str(error).strip().splitlines()[0])
        return 1
    if result is not None:
        result.show(args.rows, truncate=args.width or False)
    return 0


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = argparse.ArgumentParser(
        prog="remitflow", description="Ingest, store and analyse payment reports."
    )
    parser.add_argument(
        "--lake", help="the folder for which LAKE stands in locations (default: lake)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _commands.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to show"
        )
        subparser.add_argument(
            "--width",
            type=int,
            default=0,
            help="cut shown values to this length; 0 cuts nothing",
        )
    subparsers.add_parser("plans", help="List the ready-made plans.")
    args = parser.parse_args(argv)
    lake_args = [
        name
        for name, value in vars(args).items()
        if isinstance(value, str) and value.startswith("LAKE/")
    ]
    args.uses_default_lake = args.lake is None and bool(
        lake_args or getattr(args, "out", "") is None
    )
    args.lake = args.lake or "lake"
    for name in lake_args:
        setattr(args, name, args.lake + getattr(args, name).removeprefix("LAKE"))
    return args


def _parse_key_value_pairs(pairs: Sequence[str] | None) -> dict[str, str]:
    return {
        key: value for key, _, value in (pair.partition("=") for pair in pairs or [])
    }


def _register_input_files(spark: SparkSession, args: Namespace) -> DataFrame:
    return FileCatalog(spark, args.catalog).register(args.files)


def _topics(spark: SparkSession, args: Namespace) -> Topics:
    if args.kafka:
        rate_limit_options = (
            {"maxOffsetsPerTrigger": str(args.batch_limit)} if args.batch_limit else {}
        )
        return KafkaTopics(
            spark,
            args.kafka,
            rate_limit_options | _parse_key_value_pairs(args.kafka_option),
        )
    return FolderTopics(spark, args.topic_folder, args.batch_limit).create()


def _resolve_job_dir(
    args: Namespace,
    job_name: str,
    topics: Topics,
    topic_names: Sequence[str] | None = None,
    table: Table | None = None,
) -> str:
    """Return the job directory. The same command resumes its job; a new source, topic list or table starts another."""
    job_dir = resolve_job_folder(
        topics.spark, f"{args.jobs}/{job_name}", job_inputs(topics, topic_names, table)
    )
    log.info("the job's folder is %s", job_dir)
    return job_dir


def _resolve_output_dir(args: Namespace) -> str:
    output_dir = (
        args.out
        or f"{args.lake}/out/{args.command}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    )
    log.info("writing to %s", output_dir)
    return output_dir


def _run_streaming_job(job: MicroBatchJob, args: Namespace) -> None:
    """Run a streaming job until a signal or the 'stop' command, or with ``--once`` until its input is exhausted."""
    if args.once:
        job.catch_up()
        return
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    job.run(args.interval, stop_event.is_set)

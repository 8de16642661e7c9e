"""Tests for the physical plan properties that determine performance at scale."""

import re
from types import SimpleNamespace

import pytest

from remitflow.analytics import lookups
from remitflow.jobs import reports
from remitflow.plans.catalog import discover_plans
from remitflow.sources import datasets
from remitflow.sources.payment_table import scratch_payment_table
from remitflow.sources.scratch import LoopState, materialize, shared_folder
from tests.samples import create_df, make_payment


@pytest.fixture
def explain(spark, awkward_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": 10_000})

    def get_physical_plan(plan):
        df = (
            discover_plans()[plan](spark, awkward_dir)
            if isinstance(plan, str)
            else plan
        )
        return df._jdf.queryExecution().executedPlan().toString()

    return get_physical_plan


@pytest.mark.parametrize(
    ("plan", "pushed"),
    [
        ("payments_over_2000", "GreaterThan(amount,2000.0)"),
        ("nature_count_over_1000", "GreaterThan(amount,1000.0)"),
        ("physician_key_prefix", "StringStartsWith(_id,98485)"),
        ("physician_payments", "EqualTo(physician_id,214250)"),
        ("february_key_wildcard", "StringContains(_id,02/)"),
        ("february_key_literal", "StringContains(_id,_02/)"),
        ("payer_payments", "EqualTo(payer,Brelmoth Remedies Company)"),
        ("payer_name_search", "StringContains(payer,Dental)"),
    ],
)
def test_filter_is_pushed_down_to_scan(explain, plan, pushed):
    assert pushed in re.search(r"PushedFilters: \[(.*?)\]", explain(plan)).group(1)


@pytest.mark.parametrize(
    ("plan", "columns"),
    [
        ("top_five_nature_by_count", {"nature_of_payment"}),
        ("top_five_nature_by_rounded_total", {"nature_of_payment", "amount"}),
        ("topic_offset_audit", {"topic", "partition_id", "msg_offset", "published_at"}),
        (
            "state_year_totals",
            {
                "recipient_state",
                "program_year",
                "physician_profile_id",
                "total_amount_usdollars",
            },
        ),
    ],
)
def test_scan_prunes_unused_columns(explain, plan, columns):
    assert (
        set(
            re.findall(
                r"(\w+):\w+",
                " ".join(re.findall("ReadSchema: struct<(.*)>", explain(plan))),
            )
        )
        == columns
    )


def test_top_n_limit_is_applied_before_shuffle(explain):
    assert "TakeOrderedAndProject" in explain("top_five_physician_revenue")
    for plan in ("top_physicians_per_specialty", "audit_sample_by_nature"):
        assert re.search("WindowGroupLimit.*Partial", explain(plan))


@pytest.mark.parametrize(
    ("plan", "parser"),
    [
        ("parse_message_lines", "regexp_replace("),
        ("zeroed_amount_audit", "regexp_replace("),
        ("validate_payment_files", "regexp_replace("),
        ("load_documents_with_schema", "from_json("),
        ("document_field_census", "from_json("),
    ],
)
def test_input_is_parsed_once_without_python_udfs(explain, plan, parser):
    physical_plan = explain(plan)
    assert physical_plan.count(parser) == 1
    assert "Python" not in physical_plan


def test_read_after_small_upsert_does_not_shuffle_base(
    spark, large_dir, settings, explain
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    table = datasets.copy_payments_table(spark, large_dir)
    table.upsert(create_df(spark, [make_payment()]))
    physical_plan = explain(lookups.filter_above_amount(table.read()))
    base_scan = next(
        line for line in physical_plan.splitlines() if "payments.parquet" in line
    )
    assert "GreaterThan(amount,2000.0)" in base_scan
    assert "SortMergeJoin" not in physical_plan


def test_initial_load_is_not_reshuffled_after_correction(
    spark, large_dir, settings, explain
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    table = scratch_payment_table(spark)
    table.upsert(datasets.payments(spark, large_dir))
    table.upsert(create_df(spark, [make_payment()]))
    assert "hashpartitioning" not in explain(table.read())


def test_index_maintenance_does_not_scan_base(spark, awkward_dir):
    table = datasets.copy_payments_table(spark, awkward_dir)
    for amount in (1.0, 2.0):
        table.upsert(create_df(spark, [make_payment(amount=amount)]))
    changes_df = table.outcomes_between(table.version() - 1, table.version())
    assert not any(awkward_dir in path for path in changes_df.inputFiles())
    assert [row.amount for row in changes_df.collect()] == [2.0]


def test_lines_are_repartitioned_only_when_files_would_leave_cores_idle(
    spark, large_dir, tmp_path, explain
):
    num_cores = spark.sparkContext.defaultParallelism
    single_file_df = datasets.lines(spark, large_dir)
    assert ("Exchange" in explain(single_file_df)) == (num_cores > 2)
    single_file_df.repartition(num_cores).write.parquet(
        f"{tmp_path}/payment_lines.parquet"
    )
    assert "Exchange" not in explain(datasets.lines(spark, str(tmp_path)))


def test_materialize_writes_to_checkpoint_dir(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert all(
        str(tmp_path) in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_loop_state_retains_only_latest_checkpoint(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    state = LoopState(spark, "loop")
    df = materialize(spark.range(9), "start")
    for step in range(4):
        df = state.advance(df.filter(f"id > {step}"))
    assert df.count() == 5 and sorted(
        folder.name for folder in tmp_path.glob("*/*")
    ) == ["loop", "start"]


def test_load_report_materializes_table_once(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        reports, "_deliver", lambda report, listings, _: [report, *listings.values()]
    )
    table = datasets.copy_payments_table(spark, awkward_dir)
    outputs = reports.run_load_report(
        datasets.lines(spark, awkward_dir), table, str(tmp_path)
    )
    assert all(
        set(df.inputFiles()).isdisjoint(table.read().inputFiles()) for df in outputs
    )


def test_payment_file_reader_does_not_build_regex_per_row(explain):
    physical_plan = explain("read_payment_files")
    assert "regexp_extract_all(" in physical_plan and "concat_ws" not in physical_plan


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))

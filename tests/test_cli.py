"""End-to-end CLI tests, from CSV files on disk to reports."""

import shlex

import pytest

from remitflow import cli, schemas
from remitflow.sources.keyed_table import KeyedTable
from tests.samples import HEADER, csv_line, create_df


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Return a function that runs a CLI command against a temporary lake and returns stdout with spaces removed."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    deliveries_dir = tmp_path / "deliveries"
    deliveries_dir.mkdir()
    valid_lines = [
        HEADER,
        csv_line("1"),
        csv_line("20000", record_id="2"),
        csv_line("2.5"),
    ]
    (deliveries_dir / "good.csv").write_text("\n".join(valid_lines))
    (deliveries_dir / "mixed.csv").write_text(
        "\n".join([HEADER, csv_line("3", record_id="3"), "a,b,c"])
    )

    def run_command(line, status=0):
        assert cli.main(["--lake", str(tmp_path), *shlex.split(line)]) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_command


TOTALS_COMMAND = "sql 'SELECT count(*), sum(amount) FROM payments'"


@pytest.mark.parametrize(
    "line", ["load", "load-new", "load-good-lines", "ingest --once", "compact"]
)
def test_write_commands_fail_when_table_is_missing(run, caplog, line):
    run(line, status=1)
    assert "create it first" in caplog.text


def test_streaming_pipeline_end_to_end(run, tmp_path):
    run("create-table")
    run("index")
    run("publish")
    assert "a,b,c" in run("tail --once")
    run(f"ingest --once --keep-totals {tmp_path}/totals")
    assert "|3|20005.5|" in run(TOTALS_COMMAND)
    assert "|Meal|3|20005.0|" in run(f"show {tmp_path}/totals")
    assert "|too_short|a,b,c|" in run(f"show {tmp_path}/jobs/ingest/quarantine")
    assert "|distinct|1|" in run("index-benefit")
    assert "|7|3|20005.5|" in run("monitor revenue --once")
    assert "|20000.0|3|20000.0|false|" in run("alert --once")
    run("compact")
    assert "|all_payments|1|NULL|3|20005.5|" in run("report")
    assert '"amount":20000.0}' in run("search")
    output = run("find --where 'amount < 100' --fields _id,amount --limit 1")
    assert (
        '{"_id":"7_03/04/2023_1","amount":2.5}' in output and output.count("_id") == 1
    )
    assert '{"physician_specialty":"Doctors|Heart","total":20005.5}' in run(
        "top-specialties"
    )
    run(f"export-json --out {tmp_path}/json")
    run("export-months")
    assert (tmp_path / "json" / "_SUCCESS").exists() and (
        tmp_path / "months" / "pay_month=2023-03"
    ).exists()


def test_file_load_commands(run):
    run("create-table")
    assert "mixed.csv|2|0|1|3|0|false|" in run("validate")
    assert "|loaded|3|2|0|" in run("load-new")
    assert "|loaded|3|2|0|" in run("load-new")
    assert "|stored_all|1|NULL|2|20002.5|" in run("load")
    assert "|bad_amount|1|" in run("load-good-lines")
    assert "|3|20005.5|" in run(TOTALS_COMMAND)


def test_every_load_command_updates_index(run, spark, tmp_path):
    record = {"payer": "Acme, Inc", "record_id": "9", "total_amount_usdollars": "4"}
    create_df(spark, [record], schemas.RECORD_SCHEMA).write.parquet(
        f"{tmp_path}/records"
    )
    run("create-table")
    run("index")
    expected_totals = {
        "load-new": "|2|20002.5|",
        "load-good-lines": "|3|20005.5|",
        "merge-records": "|4|20009.5|",
    }
    for command, total in expected_totals.items():
        run(command)
        assert total in run(f"{TOTALS_COMMAND} --table {tmp_path}/payments_index")
    (tmp_path / "deliveries" / "later.csv").write_text(
        f"{HEADER}\n{csv_line('1', record_id='5')}"
    )
    run("load")
    assert "|5|20010.5|" in run(f"{TOTALS_COMMAND} --table {tmp_path}/payments_index")
    assert "|5|" in run(
        """sql "SELECT count(*) FROM payments WHERE payer = 'Acme, Inc'" """
    )
    assert run("""find --where "payer LIKE 'Acme%'" """).count("Acme") == 5
    run("drop-index")
    assert KeyedTable(spark, f"{tmp_path}/payments").indexes() == []


def test_ingest_resumes_only_with_same_topics_and_table(run, tmp_path):
    run("create-table")
    run(f"publish --files {tmp_path}/deliveries/good.csv")
    run(f"publish --files {tmp_path}/deliveries/mixed.csv --topic backfill")
    run("ingest --once")
    assert "|2|20002.5|" in run(TOTALS_COMMAND)
    run("ingest --once --topics backfill")
    assert "|3|20005.5|" in run(TOTALS_COMMAND)

    run(f"create-table --table {tmp_path}/other")
    run(f"ingest --once --table {tmp_path}/other")
    assert "|2|20002.5|" in run(f"{TOTALS_COMMAND} --table {tmp_path}/other")

    commits = sorted((tmp_path / "payments" / "_commits").iterdir())
    run("ingest --once --topics corrections,payments")
    assert sorted((tmp_path / "payments" / "_commits").iterdir()) == commits
    assert sorted(job_dir.name for job_dir in (tmp_path / "jobs").iterdir()) == [
        "ingest",
        "ingest-2",
        "ingest-3",
    ]
    assert "replaced_by" in run("retire")


def test_rows_and_width_options_truncate_output(run):
    run("create-table")
    command = """sql "SELECT repeat('x', 30) AS text FROM range(25)" """
    assert run(command).count(f"|{'x' * 30}|") == 20
    assert run(f"{command} --rows 3 --width 8").count("|xxxxx...|") == 3


def test_default_lake_is_rejected_on_cluster(run, monkeypatch, caplog):
    monkeypatch.setattr(cli, "is_one_machine", lambda spark: False)
    assert cli.main(["create-table"]) == 1 and "--lake" in caplog.text
    run("create-table")


def test_plans_can_be_listed_and_run(run, awkward_dir):
    assert "distinct_payers:" in run("plans")
    assert "BrelmothRemediesCompany" in run(f"run distinct_payers {awkward_dir}")


def test_plans_run_on_lake_without_modifying_table(run):
    run("create-table")
    run("load-new")
    assert "|7_03/04/2023_2|" in run("run payments_over_2000")
    assert "|7_03/04/2023_2|" not in run("run payments_over_2000 --set threshold=20000")
    outcomes = run("run batch_load_with_quarantine")
    assert (
        "|replaced|7_03/04/2023_2|" in outcomes
        and "|inserted|7_03/04/2023_3|" in outcomes
    )
    assert "|2|20002.5|" in run(TOTALS_COMMAND)


@pytest.mark.parametrize(
    ("line", "explanation"),
    [
        ("find --where 'payee = 1'", "`payee` cannot be resolved"),
        ("sql 'SELECT FROM WHERE ('", "Syntax error"),
        ("load --files no/such/*.csv", "does not exist"),
        ("run topic_tail", "found neither"),
        ("run first_five_documents --set n=3", "takes ['k']"),
    ],
)
def test_user_error_logs_single_line_message(run, caplog, line, explanation):
    run("create-table")
    run(line, status=1)
    assert explanation in caplog.messages[-1] and "\n" not in caplog.messages[-1]

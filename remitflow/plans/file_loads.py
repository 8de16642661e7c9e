"""Read, validate and load incoming CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.jobs.file_load import load_files, load_good_lines
from remitflow.jobs.ledger import LoadLedger
from remitflow.jobs.reports import run_load_report
from remitflow.operators.files import (
    validate_lines,
    summarize_file_validation,
    parse_wide_records,
)
from remitflow.plans import sql_parts as sql
from remitflow.schemas import HEADER_NAMES
from remitflow.sources import datasets
from remitflow.sources.scratch import scratch_folder


def read_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every record using its own file's header, returning all 75 columns as strings.

    Lines with malformed quoting are kept, with ``well_formed`` set to false and all 75 columns null.
    """
    return parse_wide_records(datasets.lines(spark, data_dir))


READ_PAYMENT_FILES_SQL = f"""
    SELECT file_id, line_no, well_formed,
        {", ".join(f"if(well_formed, {sql.value_by_header(header)}, NULL) AS {name}" for name, header in HEADER_NAMES.items())}
    FROM {sql.SPLIT_LINES} WHERE is_record"""


def validate_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's validation errors and whether the strict load would accept it.

    A file passes if its header has the seven required columns, all quoting is valid and every amount is numeric.
    """
    return summarize_file_validation(validate_lines(datasets.lines(spark, data_dir)))


VALIDATE_PAYMENT_FILES_SQL = f"""
    SELECT *, broken_lines + bad_amounts + missing_columns = 0 AS accepted
    FROM (
        SELECT file_id,
            count(*) FILTER (is_record) AS records,
            count(*) FILTER (is_record AND NOT well_formed) AS broken_lines,
            count(*) FILTER (is_record AND well_formed AND amount IS NULL) AS bad_amounts,
            min(line_no) FILTER (is_record AND (NOT well_formed OR amount IS NULL)) AS first_bad_line,
            min(missing_columns)::INTEGER AS missing_columns
        FROM {sql.VALIDATED_LINES} GROUP BY file_id
    )"""


def batch_load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load of all files into a copy of the payments table and return the result.

    A file that fails validation is logged alongside the table and none of its rows are written, so the sender
    can resubmit it in full. The last record per key across the accepted files is upserted.
    """
    table = datasets.copy_payments_table(spark, data_dir)
    load_files(datasets.lines(spark, data_dir), table)
    return table.read()


BATCH_LOAD_PAYMENTS_SQL = sql.upsert(sql.LAST_LOADED_RECORDS)


def batch_load_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report the strict load's counts and totals before and after the write. Detail listings are saved to ``out``."""
    table = datasets.copy_payments_table(spark, data_dir)
    return run_load_report(
        datasets.lines(spark, data_dir), table, out or scratch_folder(spark, "report")
    )


def _report_section_sql(source: str, label_col: str, score_expr: str) -> str:
    grouped_sql = f"SELECT {label_col} AS label, count(*) AS cnt, sum(amount) AS total FROM {source} GROUP BY ALL"
    return sql.ranking(grouped_sql, f"{score_expr} DESC, label")


BATCH_LOAD_REPORT_SQL = f"""
    WITH loaded AS {sql.LOADED_RECORDS}, kept AS ({BATCH_LOAD_PAYMENTS_SQL})
    SELECT 'loaded_specialty' AS section, * FROM ({_report_section_sql("loaded", "physician_specialty", "round(total, 2)")})
    UNION ALL SELECT 'loaded_nature', * FROM ({_report_section_sql("loaded", "nature_of_payment", "cnt")})
    UNION ALL SELECT 'stored_nature', * FROM ({_report_section_sql("kept", "nature_of_payment", "cnt")})
    UNION ALL SELECT 'loaded_all', 1, NULL, count(*), sum(amount) FROM loaded
    UNION ALL SELECT 'loaded_over_1000', 1, NULL, count(*), sum(amount) FROM loaded WHERE amount > 1000
    UNION ALL SELECT 'stored_all', 1, NULL, count(*), sum(amount) FROM kept
    UNION ALL SELECT 'stored_physician', 1, NULL, count(*), sum(amount) FROM kept WHERE physician_id = '214250'"""


def batch_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines into a copy of the payments table, quarantine the rest, and return each line's outcome."""
    table = datasets.copy_payments_table(spark, data_dir)
    return load_good_lines(
        datasets.lines(spark, data_dir), table, scratch_folder(spark, "quarantine")
    )


BATCH_LOAD_WITH_QUARANTINE_SQL = f"""
    SELECT file_id, line_no,
        CASE WHEN problem IS NOT NULL THEN problem
            WHEN row_number() OVER (PARTITION BY _id, problem ORDER BY file_id DESC, line_no DESC) > 1 THEN 'superseded'
            WHEN _id IN (SELECT _id FROM payments) THEN 'replaced'
            ELSE 'inserted' END AS outcome,
        if(problem IS NULL, _id, NULL) AS _id
    FROM {sql.VALIDATED_LINES} WHERE is_record"""


def load_new_files_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after two incremental loads: one over the first half of the files, then one over all files."""
    lines = datasets.lines(spark, data_dir)
    ledger = LoadLedger(
        datasets.copy_payments_table(spark, data_dir), scratch_folder(spark, "ledger")
    )
    min_file_id, max_file_id = (
        file_id or 0
        for file_id in lines.agg(F.min("file_id"), F.max("file_id")).first()
    )
    ledger.load_new(lines.filter(F.col("file_id") <= (min_file_id + max_file_id) // 2))
    ledger.load_new(lines)
    return ledger.read()


LOAD_NEW_FILES_LEDGER_SQL = f"""
    WITH file_keys AS (
        SELECT file_id, _id IN (SELECT _id FROM payments) OR file_id > min(file_id) OVER (PARTITION BY _id) AS known
        FROM (SELECT DISTINCT file_id, _id FROM {sql.LOADED_RECORDS})
    )
    SELECT file_id, if(accepted, 'loaded', 'refused') AS status, records,
        count(*) FILTER (NOT known) AS keys_inserted, count(*) FILTER (known) AS keys_replaced
    FROM ({VALIDATE_PAYMENT_FILES_SQL}) LEFT JOIN file_keys USING (file_id)
    GROUP BY ALL"""

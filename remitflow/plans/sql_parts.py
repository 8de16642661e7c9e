"""DuckDB SQL fragments shared by the plans' ``*_SQL`` statements.

They implement the parsing rules independently of the Spark code. Hexadecimal amounts are not
supported because DuckDB cannot parse them.
"""

PAYMENT_COLUMNS = "_id, physician_id, date_payment, payer, amount, physician_specialty, nature_of_payment"
LATEST_MESSAGE_FIRST = (
    "published_at DESC, topic DESC, partition_id DESC, msg_offset DESC"
)
HAS_BOTH_PARTIES = "physician_id <> '' AND payer <> ''"
IS_POSITIVE = "amount > 0 AND isfinite(amount)"


def number(text: str) -> str:
    """Build an expression that parses ``text`` as a double, or yields null if it is invalid."""
    whitespace = r"[ \t\n\v\f\r]*"
    pattern = rf"^{whitespace}([+-]?)(?:(NaN|Infinity)|((?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[dDfF]?){whitespace}$"
    return rf"""CASE WHEN regexp_matches({text}, '{pattern}')
        THEN try_cast(regexp_replace({text}, '{pattern}', '\1\2\3') AS DOUBLE) END"""


def parse_date(text: str) -> str:
    """Build an expression that parses ``text`` as an MM/dd/yyyy date, or yields null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d/\d\d/\d\d\d\d') AND {text} NOT LIKE '%0000'
        THEN try_strptime({text}, '%m/%d/%Y')::DATE END"""


def parse_by_position(source: str, line_column: str) -> str:
    """Build a subquery that parses ``line_column`` of ``source`` by field position, as the streaming job does."""
    return rf"""(
    SELECT *, physician_id || '_' || date_payment || '_' || record_id AS _id
    FROM (
        SELECT *,
            coalesce(array_to_string(fields[46:], '') <> '', false) AS accepted,
            replace(fields[6], '"', '') AS physician_id,
            replace(fields[20], '"', '') AS physician_specialty,
            replace(fields[28], '"', '') AS payer,
            coalesce({number("fields[31]")}, 0.0) AS amount,
            replace(fields[32], '"', '') AS date_payment,
            replace(fields[35], '"', '') AS nature_of_payment,
            replace(fields[46], '"', '') AS record_id
        FROM (
            SELECT *, regexp_extract_all(if(odd_quotes, '"', '') || {line_column} || ',', '((?:"[^"]*"|[^,"])*),', 1) AS fields
            FROM (SELECT *, len(string_split({line_column}, '"')) % 2 = 0 AS odd_quotes FROM {source})
        )
    ))"""


DATED_PAYMENTS = f"(SELECT *, {parse_date('date_payment')} AS paid_on FROM payments)"
PARSED_MESSAGES = parse_by_position("payment_messages", "msg_value")
ACCEPTED_MESSAGES = f"(SELECT * FROM {PARSED_MESSAGES} WHERE accepted)"


def latest_messages(*topics: str) -> str:
    """Build a subquery for the latest accepted message and ``messages`` count per key in ``topics`` (default: all)."""
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY _id) AS messages
    FROM {ACCEPTED_MESSAGES}
    WHERE {f"topic IN {list(topics)}" if topics else "true"}
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY {LATEST_MESSAGE_FIRST}) = 1)"""


def upsert(source: str, target: str = "payments") -> str:
    """Build a query for the result of upserting ``source`` into ``target`` on ``_id``."""
    return f"""
    WITH winners AS (SELECT {PAYMENT_COLUMNS} FROM {source})
    SELECT * FROM winners UNION ALL SELECT * FROM {target} ANTI JOIN winners USING (_id)"""


VALID_AMOUNT_RECORDS = f"""(
    SELECT *, physician_profile_id AS physician_id, date_of_payment AS date_payment,
        concat_ws('_', ifnull(physician_profile_id, 'null'), ifnull(date_of_payment, 'null'), ifnull(record_id, 'null'))
            AS _id,
        {parse_date("payment_publication_date")} AS published_on
    FROM (SELECT *, {number("total_amount_usdollars")} AS amount FROM payment_records)
    WHERE amount IS NOT NULL)"""

LATEST_RECORDS = f"""(
    SELECT * FROM {VALID_AMOUNT_RECORDS}
    QUALIFY row_number() OVER (
        PARTITION BY _id
        ORDER BY published_on DESC, amount DESC, payer DESC, physician_specialty DESC, nature_of_payment DESC,
            physician_id DESC, date_payment DESC
    ) = 1)"""

_CSV_FIELD = '"(?:[^"]|"")*"|[^,"]*'

# Each line with its parsed ``cells`` and the lowercased ``header`` of its file.
SPLIT_LINES = f"""(
    WITH split AS (
        SELECT *, line_no <> 1 AND line_text <> '' AS is_record,
            regexp_full_match(line_text || ',', '(({_CSV_FIELD}),)*') AS well_formed,
            [
                nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
                FOR cell IN regexp_extract_all(line_text || ',', '({_CSV_FIELD}),', 1)
            ] AS cells
        FROM payment_lines
    )
    SELECT * FROM split
    LEFT JOIN (SELECT file_id, [lower(cell) FOR cell IN cells] AS header FROM split WHERE line_no = 1 AND well_formed)
    USING (file_id))"""


def value_by_header(name: str) -> str:
    """Build an expression that looks up a field of ``SPLIT_LINES`` by header name."""
    return f"cells[list_position(header, '{name.lower()}')]"


VALIDATED_LINES = f"""(
    SELECT *,
        concat_ws('_', ifnull(physician_id, 'null'), ifnull(date_payment, 'null'), ifnull(record_id, 'null')) AS _id,
        CASE WHEN missing_columns > 0 THEN 'bad_header'
            WHEN NOT well_formed THEN 'broken_line'
            WHEN amount IS NULL THEN 'bad_amount' END AS problem
    FROM (
        SELECT file_id, line_no, is_record, well_formed,
            {value_by_header("Physician_Profile_ID")} AS physician_id,
            {value_by_header("Date_of_Payment")} AS date_payment,
            {value_by_header("Record_ID")} AS record_id,
            {value_by_header("Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name")} AS payer,
            {number(value_by_header("Total_Amount_of_Payment_USDollars"))} AS amount,
            {value_by_header("Physician_Specialty")} AS physician_specialty,
            {value_by_header("Nature_of_Payment_or_Transfer_of_Value")} AS nature_of_payment,
            7 - ifnull(len(list_intersect(header, [
                'physician_profile_id', 'date_of_payment', 'record_id',
                'applicable_manufacturer_or_applicable_gpo_making_payment_name', 'total_amount_of_payment_usdollars',
                'physician_specialty', 'nature_of_payment_or_transfer_of_value'
            ])), 0) AS missing_columns
        FROM {SPLIT_LINES}
    ))"""

LOADED_RECORDS = f"""(
    SELECT * FROM {VALIDATED_LINES} WHERE is_record QUALIFY count(problem) OVER (PARTITION BY file_id) = 0)"""

LAST_LOADED_RECORDS = f"""(
    SELECT * FROM {LOADED_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY file_id DESC, line_no DESC) = 1)"""


def ranking(query: str, order_by: str, k: int | None = None) -> str:
    """Wrap ``query`` to add a ``rank`` column, keeping only the top ``k`` rows if ``k`` is set."""
    limit_clause = f"QUALIFY rank <= {k}" if k else ""
    return f"SELECT (row_number() OVER (ORDER BY {order_by}))::INTEGER AS rank, * FROM ({query}) {limit_clause}"

"""Test data builders. All names, IDs, amounts and malformed text are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from remitflow import schemas

START = datetime(2025, 3, 3, tzinfo=UTC)
HEADER = ",".join(schemas.HEADER_NAMES.values())
SCHEMAS = {
    "payments": schemas.PAYMENT_SCHEMA,
    "payment_messages": schemas.MESSAGE_SCHEMA,
    "payment_lines": schemas.LINE_SCHEMA,
    "payment_records": schemas.RECORD_SCHEMA,
    "payment_documents": schemas.DOCUMENT_SCHEMA,
}
_KEY_PARTS = ("physician_id", "date_payment", "record_id")
_PAYMENT_DEFAULTS = {
    "physician_id": "7",
    "date_payment": "03/04/2023",
    "record_id": "1",
    "payer": "Acme, Inc",
    "physician_specialty": "Doctors|Heart",
    "nature_of_payment": "Meal",
}


def quoted(text: str | None) -> str:
    return "" if text is None else '"' + text.replace('"', '""') + '"'


def csv_line(
    amount: str = "10.5",
    columns: Sequence[str] = schemas.RECORD_COLUMNS,
    **text: str | None,
) -> str:
    """Build one line of a source CSV file. Text fields are quoted; the amount is written verbatim."""
    raw_fields = {
        schemas.PAYMENT_SOURCE_COLUMNS[field]: quoted(value)
        for field, value in (_PAYMENT_DEFAULTS | text).items()
    }
    raw_fields |= {
        "change_type": '"NEW"',
        "total_amount_usdollars": amount,
        "payment_publication_date": '"06/30/2024"',
    }
    return ",".join(raw_fields.get(column, "") for column in columns)


def make_payment(record_id: object = 1, **overrides) -> dict:
    row = _PAYMENT_DEFAULTS | {"amount": 10.5, "record_id": record_id} | overrides
    key = "_".join(
        "null" if row[column] is None else str(row[column]) for column in _KEY_PARTS
    )
    return {name: ({"_id": key} | row)[name] for name in schemas.PAYMENT_COLUMNS}


def message(
    value: str | None,
    offset: int,
    minutes: float = 0,
    topic: str = "payments",
    partition: int = 0,
) -> dict:
    timestamp = START + timedelta(minutes=minutes)
    return dict(
        zip(
            schemas.MESSAGE_SCHEMA.names,
            (topic, partition, offset, timestamp, None, value),
        )
    )


def make_file_lines(file_id: int, *texts: str) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, 1)
    ]


def create_df(
    spark: SparkSession,
    rows: Iterable[dict],
    schema: StructType | str = schemas.PAYMENT_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(
            rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


_EDGE_CASE_VALUES = {
    "physician_id": [
        None,
        "",
        "98485",
        "984850",
        "198485",
        "214250",
        " 214250",
        "1_2",
        "1",
        "2",
        "3",
        "4",
        "5",
    ],
    "date_payment": [
        *(
            None,
            "",
            "2/5/2023",
            "2023-02-05",
            "02/30/2023",
            "01/01/0000",
            "03/04/2023\n",
            "٠٢/05/2023",
        ),
        *(
            "02/29/2024",
            "01/02/2023",
            "07/01/2023",
            "12/29/2023",
            "01/01/1970",
            "02/01/2022",
            "02/28/2023",
        ),
    ],
    "record_id": [None, "", "null", "x1", *map(str, range(12))],
    "payer": [
        *(
            None,
            "",
            "...",
            "Brelmoth Remedies Company",
            "BRELMOTH REMEDIES COMPANY ",
            "Tavrosk Cardio Devices Inc.",
        ),
        *('A "B" Dental, Inc', "a b dental inc", "Occidental\\", "Santé 𝒜", "SANTÉ ｚ"),
    ],
    "physician_specialty": [
        *(None, "", "|", "Doctors", "Doctors|Heart", "Doctors||Old"),
        *("Doctors|Heart|Old", "Dentists|Jaw"),
    ],
    "nature_of_payment": [
        None,
        "",
        "Meal",
        "meal",
        "Travel, Stay",
        "Fee",
        "Gift",
        "Prize",
    ],
}
_AMOUNTS = [
    None,
    0.0,
    -7.25,
    0.5,
    1.5,
    2.5,
    12.25,
    19.75,
    33.0,
    1000.0,
    1000.25,
    2000.0,
    2000.25,
    9999.75,
    10_000.0,
]
_VALID_AMOUNT_STRINGS = [
    "10.5",
    "2.5",
    "0",
    "-3.25",
    " 7.25 ",
    "5.00d",
    "1.5E3",
    "10000",
    "25000.5",
    ".5",
    "+4.",
]
_INVALID_AMOUNT_STRINGS = [
    "",
    '""',
    '" "',
    "N/A",
    "nan",
    "inf",
    "$5.00",
    '"1,250.00"',
    "1,250.00",
    '"90.75"',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate five small tables from a few edge-case values, so ties, duplicates, nulls and boundaries are common."""
    rng = random.Random(seed)
    shared_keys = [
        {column: rng.choice(_EDGE_CASE_VALUES[column]) for column in _KEY_PARTS}
        for _ in range(50)
    ]

    def sample_fields(key_reuse_rate: float) -> dict:
        fields = {
            name: rng.choice(values) for name, values in _EDGE_CASE_VALUES.items()
        }
        return (
            fields | rng.choice(shared_keys)
            if rng.random() < key_reuse_rate
            else fields
        )

    payment_rows = [
        make_payment(**sample_fields(0.08), amount=rng.choice(_AMOUNTS))
        for _ in range(700)
    ]
    payment_rows += [
        make_payment(record_id, amount=amount)
        for record_id, amount in enumerate([5.0, 5.0, 5.0, 1e7], 100)
    ]
    payment_rows += [
        make_payment(
            value, physician_id="9", nature_of_payment="Odd", amount=float(value)
        )
        for value in ("nan", "inf", "-inf")
    ]
    payment_rows += [make_payment(_id="no key"), make_payment(_id="02/_x")]
    unique_payments = list({row["_id"]: row for row in payment_rows}.values())
    return {
        "payments": unique_payments,
        "payment_messages": _generate_edge_case_messages(
            rng, [sample_fields(0.8) for _ in range(200)]
        ),
        "payment_lines": _generate_edge_case_lines(
            rng, [sample_fields(0.7) for _ in range(120)]
        ),
        "payment_records": _generate_edge_case_records(
            rng, [sample_fields(0.6) for _ in range(300)]
        ),
        "payment_documents": _generate_edge_case_documents(
            rng, [*unique_payments[:80], make_payment(900), make_payment(901)]
        ),
    }


def _generate_edge_case_messages(
    rng: random.Random, payments: list[dict]
) -> list[dict]:
    payloads = [
        csv_line(
            rng.choice(_VALID_AMOUNT_STRINGS * 2 + _INVALID_AMOUNT_STRINGS), **fields
        )
        for fields in payments
    ]
    payloads += [
        None,
        "",
        "a,b,c",
        HEADER,
        HEADER.upper(),
        csv_line()[:90],
        csv_line() + '"',
        '"' + csv_line(),
    ]
    payloads += [
        csv_line() + ",more",
        csv_line(record_id="8", payer="long" * 5000),
        csv_line("5", record_id="100"),
    ]
    extreme_amounts = ("NaN", "-Infinity", "1e300", "3")
    payloads += [
        csv_line(amount, record_id="77", nature_of_payment="Odd")
        for amount in extreme_amounts
    ]
    payloads += rng.choices(payloads, k=150)
    minutes = [
        0,
        0,
        0.0005,
        1,
        14.99,
        15,
        30,
        60,
        90.001,
        120,
        1439.99,
        1440,
        2880,
        2880.001,
        2940,
        6000,
    ]
    topics = ["payments", "payments", "corrections", "backfill", "Payments"]
    offsets = rng.sample(range(3_000_000), len(payloads))
    return [
        message(
            payload, offset, rng.choice(minutes), rng.choice(topics), rng.randrange(2)
        )
        for payload, offset in zip(payloads, offsets)
    ]


def _generate_edge_case_lines(rng: random.Random, payments: list[dict]) -> list[dict]:
    def make_body(columns: Sequence[str] = schemas.RECORD_COLUMNS) -> list[str]:
        amounts = [*_VALID_AMOUNT_STRINGS, '"90.75"']
        return [
            csv_line(rng.choice(amounts), columns, **fields)
            for fields in rng.choices(payments, k=20)
        ]

    def make_header(columns: Sequence[str]) -> str:
        return ",".join(
            quoted(schemas.HEADER_NAMES[column].upper()) for column in columns
        )

    reversed_columns = schemas.RECORD_COLUMNS[::-1]
    columns_without_amount = [
        column
        for column in schemas.RECORD_COLUMNS
        if column != "total_amount_usdollars"
    ]
    files = [
        [
            HEADER,
            *make_body(),
            "",
            csv_line(columns=schemas.RECORD_COLUMNS[:46]),
            csv_line() + ",more",
        ],
        [make_header(reversed_columns), *make_body(reversed_columns)],
        [HEADER],
        [
            HEADER,
            *make_body(),
            *map(csv_line, _INVALID_AMOUNT_STRINGS),
            HEADER,
            "a,b,c",
        ],
        [HEADER, *make_body(), csv_line()[:-1], csv_line() + "x", 'a"b' + csv_line()],
        [make_header(columns_without_amount), *make_body(columns_without_amount)],
        ['"' + HEADER, *make_body()],
        [HEADER, *make_body(), *make_body()],
        ["", ""],
    ]
    lines = [
        line
        for file_id, texts in enumerate(files, 1)
        for line in make_file_lines(file_id, *texts)
    ]
    lines += make_file_lines(20, HEADER, *make_body())[1:]
    rng.shuffle(lines)
    return lines


def _generate_edge_case_records(rng: random.Random, payments: list[dict]) -> list[dict]:
    values_by_column = {
        "total_amount_usdollars": [
            *_VALID_AMOUNT_STRINGS,
            None,
            "N/A",
            "1,250.00",
            "nan",
        ],
        "payment_publication_date": [None, "6/30/2025", "06/30/2024", "01/15/2025"],
        "program_year": [None, "", "2022", "2023", "2023", "2024", "23"],
        "payer_id": [None, "", *map(str, range(200))],
        "submitter": [None] * 40 + ["", "Parent", "Other Parent"],
        "recipient_state": [None, "", " ", "ca", " CA ", "NY"],
        "teaching_hospital_id": [None, "", "10", "11", "12"],
        "teaching_hospital_name": [None, "", "North", "NORTH"],
        "dispute_status_for_publication": [None, "Yes", "No", "No", "yes"],
        **{
            f"product_name_{slot}": [None, None, None, "", "Pill", " PILL ", "Stent"]
            for slot in schemas.PRODUCT_SLOTS
        },
    }
    records = [
        {
            schemas.PAYMENT_SOURCE_COLUMNS[field]: value
            for field, value in fields.items()
        }
        | {column: rng.choice(values) for column, values in values_by_column.items()}
        for fields in payments
    ]
    return [*records, *records[:20], {}]


def _generate_edge_case_documents(
    rng: random.Random, payments: list[dict]
) -> list[dict]:
    def make_json_variants(row: dict) -> list[str | None]:
        valid_json = json.dumps(row, ensure_ascii=rng.random() < 0.5)
        overrides = [
            {"amount": "12"},
            {"physician_id": 123, "payer": {"a": ["é", 1]}},
            {"Payer": True, "x": {"amount": 1}},
        ]
        schema_drift_variants = [json.dumps(row | override) for override in overrides]
        duplicate_key_json = valid_json[:-1] + ',"amount":[1],"payer":"last"}'
        return (
            [valid_json] * 4
            + schema_drift_variants
            + [
                duplicate_key_json,
                valid_json[:-1],
                valid_json + "x",
                None,
                "",
                "[]",
                "{}",
            ]
        )

    return [
        {"_id": row["_id"], "doc_json": rng.choice(make_json_variants(row))}
        for row in payments
    ]

"""Tests for value and line parsing rules. The malformed lines and documents are synthetic."""

import itertools
import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from remitflow import schemas
from remitflow.functions import csv_fields
from remitflow.functions.amounts import parse_amount_strict, round_to_dollars
from remitflow.functions.dates import utc_day, parse_date
from remitflow.operators.documents import count_field_types, read_documents
from remitflow.operators.files import validate_lines
from remitflow.operators.messages import FIELD_POSITIONS, parse_messages
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.samples import HEADER, csv_line, make_file_lines, create_df, make_payment


def texts(spark, values):
    return create_df(spark, [{"text": value} for value in values], "text string")


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_record_layout():
    assert len(schemas.RECORD_COLUMNS) == 75
    assert FIELD_POSITIONS == {
        "physician_id": 5,
        "physician_specialty": 19,
        "payer": 27,
        "amount": 30,
        "date_payment": 31,
        "nature_of_payment": 34,
        "record_id": 45,
    }


def test_lenient_split_on_every_short_line(spark):
    def build_expected_row(line):
        fields = brute_force.lenient_split(line)
        extracted_fields = (
            [fields[2], fields[1], "".join(fields[3:])[:1]]
            if len(fields) > 2
            else ["", "", ""]
        )
        has_odd_quotes = line.count('"') % 2 == 1
        return (
            line,
            extracted_fields,
            len(fields) == 3 and not has_odd_quotes,
            has_odd_quotes,
        )

    lines = generate_all_strings('a,"', 9) + generate_all_strings('<,">\n', 6)
    text = F.col("text")
    split_df = texts(spark, lines).select(
        text,
        csv_fields.extract_fields_lenient(text, [2, 1]),
        csv_fields.has_field_count(text, 3),
        csv_fields.has_odd_quotes(text),
    )
    assert_same_rows(split_df, map(build_expected_row, lines))


def test_strict_split_on_every_short_line(spark):
    lines = generate_all_strings('é,"\\', 7)
    text = F.col("text")
    values = F.transform(csv_fields.split_fields_strict(text), csv_fields.field_value)
    split_df = texts(spark, lines).select(
        text, F.when(csv_fields.is_well_formed(text), values)
    )
    assert_same_rows(
        split_df, ((line, brute_force.parse_csv_line_strict(line)) for line in lines)
    )


@pytest.mark.parametrize("positions", [[1, 2, 3], [2, 5], []], ids=str)
def test_strict_field_extraction_on_every_short_line(spark, positions):
    def build_expected_row(line):
        values = brute_force.parse_csv_line_strict(line)
        values_by_position = dict(enumerate(values or [], 1))
        return (
            line,
            [values_by_position.get(position) for position in positions],
            values is not None,
        )

    lines = generate_all_strings('é,"\n', 7)
    gaps = csv_fields.compute_field_gaps(F.lit(positions).cast("array<int>"), 3)
    fields = csv_fields.extract_fields_strict(F.col("text"), gaps, 3)
    values = F.transform(F.slice(fields, 1, len(positions)), csv_fields.field_value)
    assert_same_rows(
        texts(spark, lines).select("text", values, fields[3] == ""),
        map(build_expected_row, lines),
    )


def test_malformed_message_parsing_matches_reference(spark):
    rng = random.Random(1)

    def make_fuzzed_line():
        line = csv_line()
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(['"', ",", '""', "\n", "𝒜", ""])
                + line[pos + rng.choice([0, 0, 1, 40]) :]
            )
        return line

    def build_expected_row(line):
        fields = brute_force.lenient_split(line)
        text = [fields[n].replace('"', "") for n in (5, 31, 45, 27, 19, 34)]
        return (
            line,
            "_".join(text[:3]),
            *text[3:],
            brute_force.number(fields[30]) or 0.0,
        )

    lines = [make_fuzzed_line() for _ in range(5000)]
    accepted_lines = [
        line for line in lines if any(brute_force.lenient_split(line)[45:])
    ]
    assert 1000 < len(accepted_lines) < 4500
    parsed_df = parse_messages(texts(spark, [*lines, None]), "text").filter("accepted")
    columns = (
        "text",
        "_id",
        "payer",
        "physician_specialty",
        "nature_of_payment",
        "amount",
    )
    assert_same_rows(
        parsed_df.select(*columns), map(build_expected_row, accepted_lines)
    )


def test_very_long_lines_are_not_truncated(spark):
    payer = 'a,"' * 200_000
    line = csv_line(payer=payer) + ',"x"' * 200_000
    assert parse_messages(texts(spark, [line]), "text").first().payer == payer.replace(
        '"', ""
    )
    lines_df = create_df(spark, make_file_lines(1, HEADER, line), schemas.LINE_SCHEMA)
    assert validate_lines(lines_df).filter("is_record").first().payer == payer


@pytest.mark.parametrize(
    ("line", "streamed", "loaded"),
    [
        (csv_line(), make_payment(), make_payment()),
        (csv_line('"90.87"'), make_payment(amount=0.0), make_payment(amount=90.87)),
        (csv_line("90.87d"), make_payment(amount=90.87), make_payment(amount=90.87)),
        (csv_line(""), make_payment(amount=0.0), None),
        (csv_line("nan"), make_payment(amount=0.0), None),
        (
            csv_line(physician_specialty=""),
            make_payment(physician_specialty=""),
            make_payment(physician_specialty=None),
        ),
        (
            csv_line(physician_id=None),
            make_payment(physician_id=""),
            make_payment(physician_id=None),
        ),
        (
            csv_line(payer='A "B", Inc\\'),
            make_payment(payer="A B, Inc\\"),
            make_payment(payer='A "B", Inc\\'),
        ),
        (csv_line(columns=schemas.RECORD_COLUMNS[:46]), make_payment(), make_payment()),
        (
            csv_line(columns=schemas.RECORD_COLUMNS[:60], record_id=None),
            None,
            make_payment(None),
        ),
        (
            csv_line(columns=schemas.RECORD_COLUMNS[:60], record_id=""),
            make_payment(""),
            make_payment(None),
        ),
        (
            csv_line("1,000"),
            make_payment("", amount=1.0, date_payment="000", nature_of_payment=""),
            make_payment(None, amount=1.0, date_payment="000", nature_of_payment=None),
        ),
        ("a,b,c", None, None),
    ],
    ids=range(13),
)
def test_stream_and_file_load_apply_separate_parsing_rules(
    spark, line, streamed, loaded
):
    def collect_as_dicts(df):
        return [row.asDict() for row in df.select(*schemas.PAYMENT_COLUMNS).collect()]

    assert collect_as_dicts(
        parse_messages(texts(spark, [line]), "text").filter("accepted")
    ) == ([streamed] if streamed else [])
    validated_df = validate_lines(
        create_df(spark, make_file_lines(1, HEADER, line), schemas.LINE_SCHEMA)
    )
    assert collect_as_dicts(validated_df.filter("is_record AND problem IS NULL")) == (
        [loaded] if loaded else []
    )


def test_amount_parsing_matches_reference(spark):
    tokens = ["", "-", "1", ".", "e", "0x", "p", "f", " "]
    values = sorted(
        {"".join(combination) for combination in itertools.product(tokens, repeat=5)}
    )
    values += ["NaN", "+NaN", "-Infinity", "nan", "inf", "INFINITY", "NaNd", "1e999"]
    values += ["\t5\r\n", "\x005", "\xa05", "٥", None]
    values += ["1,000", "$5", '"5"', "1_0", "5.00E0", "5D", "0X1.8P+1"]
    parsed_df = texts(spark, values).select("text", parse_amount_strict(F.col("text")))
    assert_same_rows(
        parsed_df, ((value, brute_force.number(value)) for value in values)
    )


def test_date_parsing_matches_reference(spark):
    years = ("0000", "0001", "1500", "1582", "1900", "2000", "2023", "2024", "9999")
    values = [
        f"{month:02}/{day:02}/{year}"
        for month in range(14)
        for day in range(33)
        for year in years
    ]
    values += [
        None,
        "",
        "2/5/2023",
        "2023-02-05",
        " 02/05/2023",
        "02/05/2023\n",
        "02/05/20234",
        "٠٢/05/2023",
    ]
    parsed_df = texts(spark, values).select("text", parse_date(F.col("text")))
    assert_same_rows(parsed_df, ((value, brute_force.day(value)) for value in values))


def test_round_to_dollars_uses_half_even_rounding(spark):
    amounts_df = spark.range(-4000, 4000).select((F.col("id") / 8).alias("amount"))
    assert amounts_df.filter(
        round_to_dollars(F.col("amount")) != F.bround("amount")
    ).isEmpty()


def test_utc_day_handles_epoch_boundary(spark):
    days_df = spark.range(-1, 1).select(utc_day(F.timestamp_micros("id")))
    assert_same_rows(days_df, [[date(1969, 12, 31)], [date(1970, 1, 1)]])


def _parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(2)
    valid_payloads = [
        r'{"payer":"A \"B\" é\\","amount":12.5,"x":{"payer":"no","k":1,"k":2}}',
        r'{ "amount" : "12", "physician_id" : 123, "payer" : [1, "~a", {"b": null}], "Payer": true }',
        r'{"amount":1,"payer":"","amount":{"a":2},"date_payment":false,"seal":"x","":null}',
    ]

    def make_fuzzed_payload():
        text = rng.choice(valid_payloads)
        pos = rng.randrange(len(text) + 1)
        injected_char = rng.choice(['"', "\\", ",", "}", "]", "{", " ", "\t", "1", ""])
        return text[:pos] + injected_char + text[pos + rng.randrange(3) :]

    edge_cases = [
        None,
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        "5",
        "{}",
        "{},{}",
        '{},{"seal":1}]',
        "{} x",
    ]
    edge_cases += ["{'a':1}", '{"amount":NaN}']
    edge_cases += [
        '{"amount":"NaN"}',
        '{"amount":1e999}',
        '{"amount":-1E2}',
        '{"amount":12345678901234567890123}',
        " {}\n",
    ]
    all_payloads = [
        *valid_payloads,
        *edge_cases,
        *(make_fuzzed_payload() for _ in range(3000)),
    ]
    return [{"_id": f"{n:05}", "doc_json": text} for n, text in enumerate(all_payloads)]


def test_document_parsing_matches_python_json(spark, documents):
    def convert_field(name, value):
        if name == "amount":
            return float(value) if type(value) in (int, float) else None
        is_null_or_string = value is None or isinstance(value, str)
        return (
            value
            if is_null_or_string
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )

    def build_expected_row(document):
        parsed = _parse_json_object(document["doc_json"])
        values = (
            convert_field(name, (parsed or {}).get(name))
            for name in schemas.PAYMENT_VALUE_COLUMNS
        )
        return document["_id"], *values, parsed is not None

    assert_same_rows(
        read_documents(create_df(spark, documents, schemas.DOCUMENT_SCHEMA)),
        map(build_expected_row, documents),
    )


def test_field_type_counts_match_python_json(spark, documents):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    ids_by_field = {}
    for document in documents:
        for name, value in (_parse_json_object(document["doc_json"]) or {}).items():
            ids_by_field.setdefault(
                (name, json_types.get(type(value), "null")), []
            ).append(document["_id"])
    expected = [
        (*field, len(ids), min(ids), field[0] in schemas.PAYMENT_COLUMNS)
        for field, ids in ids_by_field.items()
    ]
    assert_same_rows(
        collect_rows(
            count_field_types(create_df(spark, documents, schemas.DOCUMENT_SCHEMA))
        ),
        expected,
    )


def test_json_number_in_string_column_preserves_original_format(spark):
    values = [
        "1e999",
        "12345678901234567890.5",
        "12345678.0",
        "-0",
        '[1.50,"#2","3",{"#":4E0}]',
    ]
    documents = [
        {"_id": value, "doc_json": f'{{"x":"1,","payer": {value} }}'}
        for value in values
    ]
    parsed_df = read_documents(create_df(spark, documents, schemas.DOCUMENT_SCHEMA))
    assert_same_rows(parsed_df.select("_id", "payer"), zip(values, values))

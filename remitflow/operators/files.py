"""Parse incoming CSV files using each file's own header.

Parsing is strict: empty fields become null, quoting must be valid and the amount must be
numeric. Missing trailing fields become null, and fields beyond the header are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.amounts import parse_amount_strict
from remitflow.functions.csv_fields import (
    field_value,
    compute_field_gaps,
    is_well_formed,
    extract_fields_strict,
    split_fields_strict,
)
from remitflow.functions.keys import payment_key
from remitflow.functions.text import ascii_lower
from remitflow.operators.columns import computed_once
from remitflow.operators.joins import join_summary
from remitflow.schemas import (
    HEADER_LINE,
    HEADER_NAMES,
    LINE_ID,
    PAYMENT_COLUMNS,
    PAYMENT_SOURCE_COLUMNS,
    RECORD_COLUMNS,
)
from remitflow.sources.scratch import materialize


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header line, keeping all other lines regardless of content."""
    return lines.filter(F.col("line_no") != HEADER_LINE)


def parse_file_layouts(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the layout of ``columns`` for each file with a well-formed header, matching names case-insensitively.

    ``positions`` holds each column's 1-based position (0 if missing). ``gaps`` holds the gaps between matched
    columns in file order, and ``slots`` holds each column's index in the extracted fields (-1 if missing).
    """
    header, header_names, positions, sorted_positions = map(
        F.col, ("line_text", "names", "positions", "ascending")
    )
    expected_names = F.lit([HEADER_NAMES[column].lower() for column in columns])
    return (
        lines.filter((F.col("line_no") == HEADER_LINE) & is_well_formed(header))
        .transform(
            computed_once,
            "names",
            F.transform(split_fields_strict(ascii_lower(header)), field_value),
        )
        .transform(
            computed_once,
            "positions",
            F.transform(
                expected_names, lambda name: F.array_position(header_names, name)
            ),
        )
        .transform(
            computed_once, "ascending", F.sort_array(F.array_remove(positions, 0))
        )
        .select(
            "file_id",
            "positions",
            compute_field_gaps(sorted_positions, len(columns)).alias("gaps"),
            F.transform(
                positions,
                lambda pos: F.array_position(sorted_positions, pos).cast("int") - 1,
            ).alias("slots"),
            F.size(sorted_positions).alias("found"),
        )
    )


def split_by_header(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract ``columns`` from each line and add ``is_record``, ``well_formed`` and ``missing_columns``."""
    num_columns = len(columns)
    # Materialize so the planner sees that the layouts are small enough to broadcast and avoids shuffling the lines.
    layouts = materialize(parse_file_layouts(lines, columns), "layouts")
    fields = extract_fields_strict(
        F.col("line_text"),
        F.coalesce("gaps", F.array_repeat(F.lit(0), num_columns)),
        num_columns,
    )
    parsed = computed_once(
        join_summary(lines, layouts, ["file_id"], "left"), "fields", fields
    ).select(
        *lines.columns,
        ((F.col("line_no") != HEADER_LINE) & (F.col("line_text") != "")).alias(
            "is_record"
        ),
        (F.get("fields", num_columns) == "").alias("well_formed"),
        (num_columns - F.coalesce("found", F.lit(0))).alias("missing_columns"),
        *(
            F.get("fields", F.get("slots", i)).alias(column)
            for i, column in enumerate(columns)
        ),
    )
    return parsed.withColumns(
        {column: field_value(F.col(column)) for column in columns}
    )


def parse_wide_records(lines: DataFrame) -> DataFrame:
    """Parse every record into all 75 string columns, which are null unless the line is ``well_formed``."""
    layouts = materialize(
        parse_file_layouts(lines, RECORD_COLUMNS).select("file_id", "positions"),
        "layouts",
    )
    line = F.col("line_text")
    positions = F.col("positions")
    records = join_summary(
        drop_header_lines(lines).filter(line != ""), layouts, ["file_id"], "left"
    )
    parsed = computed_once(
        records, "fields", F.when(is_well_formed(line), split_fields_strict(line))
    ).select(
        *LINE_ID,
        F.col("fields").isNotNull().alias("well_formed"),
        *(
            F.get("fields", positions[i].cast("int") - 1).alias(column)
            for i, column in enumerate(RECORD_COLUMNS)
        ),
    )
    return parsed.withColumns(
        {column: field_value(F.col(column)) for column in RECORD_COLUMNS}
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into the seven payment columns and record any validation error in ``problem``."""
    validation_error = (
        F.when(F.col("missing_columns") > 0, "bad_header")
        .when(~F.col("well_formed"), "broken_line")
        .when(F.col("amount").isNull(), "bad_amount")
    )
    return (
        split_by_header(lines, list(PAYMENT_SOURCE_COLUMNS.values()))
        .withColumnsRenamed(
            {column: field for field, column in PAYMENT_SOURCE_COLUMNS.items()}
        )
        .transform(computed_once, "amount", parse_amount_strict(F.col("amount")))
        .withColumns(
            {
                "_id": payment_key(),
                "problem": F.when(F.col("is_record"), validation_error),
            }
        )
        .select(
            *lines.columns,
            "is_record",
            "well_formed",
            "missing_columns",
            "problem",
            *PAYMENT_COLUMNS,
        )
    )


def is_valid_record() -> Column:
    """Return a predicate matching records that passed ``validate_lines``."""
    return F.col("is_record") & F.col("problem").isNull()


def summarize_file_validation(validated_lines: DataFrame) -> DataFrame:
    """Summarize validation errors per file and flag whether the strict load accepts it."""
    is_malformed = F.col("is_record") & ~F.col("well_formed")
    has_invalid_amount = (
        F.col("is_record") & F.col("well_formed") & F.col("amount").isNull()
    )
    file_stats = validated_lines.groupBy("file_id").agg(
        F.count_if("is_record").alias("records"),
        F.count_if(is_malformed).alias("broken_lines"),
        F.count_if(has_invalid_amount).alias("bad_amounts"),
        F.min(F.when(is_malformed | has_invalid_amount, F.col("line_no"))).alias(
            "first_bad_line"
        ),
        F.max("missing_columns").alias("missing_columns"),
    )
    return file_stats.withColumn(
        "accepted", F.col("first_bad_line").isNull() & (F.col("missing_columns") == 0)
    )

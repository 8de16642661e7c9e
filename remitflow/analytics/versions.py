"""Payment change tracking: change feeds, version histories, and record snapshots per publication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions.dates import parse_date
from remitflow.functions.text import filled, matching_condition_names
from remitflow.operators.messages import accepted_payments
from remitflow.operators.ranking import max_row_per_key
from remitflow.operators.records import records_to_payments, filter_valid_amounts
from remitflow.operators.runs import value_runs
from remitflow.schemas import MESSAGE_ID, MESSAGE_ORDER, PAYMENT_VALUE_COLUMNS
from remitflow.sources.scratch import materialize

_VERSIONED_COLUMNS = ("payer", "amount", "physician_specialty", "nature_of_payment")


def build_change_feed(messages: DataFrame, payments: DataFrame) -> DataFrame:
    """Classify the latest message per key as insert, update or unchanged relative to the stored payment."""
    old, new = F.col("old"), F.col("new")
    latest = max_row_per_key(
        accepted_payments(messages), ["_id"], [*MESSAGE_ORDER, *PAYMENT_VALUE_COLUMNS]
    )
    latest = materialize(latest.select("_id", *PAYMENT_VALUE_COLUMNS), "latest")
    # The keys alone are often small enough to broadcast, which avoids shuffling the stored table.
    stored = payments.join(latest, "_id", "left_semi").select(
        "_id", F.struct(*PAYMENT_VALUE_COLUMNS).alias("old")
    )
    changed = matching_condition_names(
        {
            name: ~old[name].eqNullSafe(new[name])
            for name in sorted(PAYMENT_VALUE_COLUMNS)
        }
    )
    return (
        latest.select("_id", F.struct(*PAYMENT_VALUE_COLUMNS).alias("new"))
        .join(stored, "_id", "left")
        .select(
            "_id",
            F.when(old.isNull(), "insert")
            .when(old == new, "unchanged")
            .otherwise("update")
            .alias("change_kind"),
            F.when(old.isNotNull(), F.array_join(changed, ",")).alias("changed_fields"),
            old.amount.alias("old_amount"),
            new.amount.alias("new_amount"),
        )
    )


def build_version_history(
    messages: DataFrame, num_slices: int | None = None
) -> DataFrame:
    """Build each payment's SCD Type 2 history with validity intervals. Resends do not create new versions."""
    events = accepted_payments(messages).select(
        "_id", *MESSAGE_ORDER, F.struct(*_VERSIONED_COLUMNS).alias("value")
    )
    return value_runs(events, "_id", "published_at", MESSAGE_ID, num_slices).select(
        "_id",
        F.col("run").cast("int").alias("version_no"),
        "value.*",
        F.col("start").alias("valid_from"),
        F.col("end").alias("valid_to"),
        F.col("events").alias("messages"),
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest published version of each record id, even if a correction changed its key."""
    precedence = ["published_on", "amount", "_id", "payer", "nature_of_payment"]
    payments = records_to_payments(records.filter(filled("record_id")))
    latest = max_row_per_key(
        payments, ["record_id"], precedence, F.count("*").alias("versions")
    )
    return latest.select(
        "record_id",
        "_id",
        "payer",
        "amount",
        "nature_of_payment",
        "published_on",
        "versions",
    )


def summarize_restatements(records: DataFrame) -> DataFrame:
    """Summarize active, added and restated records per publication date, payer and program year.

    A version is valid from its publication until the record's next one. Versions are pre-aggregated by validity
    period, so only the aggregates are exploded across publications, of which there is at most one per day.
    """
    tracked_columns = ["amount", "payer_id", "program_year"]
    since = F.col("since")
    until = F.col("until")
    published_on = F.col("published_on")
    dated_records = records.withColumn(
        "since", parse_date(F.col("payment_publication_date"))
    )
    valid_records = filter_valid_amounts(
        dated_records.filter(filled("record_id") & since.isNotNull())
    )
    window = Window.partitionBy("record_id").orderBy(since)
    periods = (
        max_row_per_key(valid_records, ["record_id", "since"], tracked_columns)
        .withColumns(
            {
                "until": F.lead(since).over(window),
                "earlier": F.lag(F.struct(*tracked_columns)).over(window),
            }
        )
        .groupBy("payer_id", "program_year", since, until)
        .agg(
            F.count("*").alias("records"),
            F.sum("amount").alias("total"),
            F.count_if(F.isnull("earlier")).alias("added"),
            F.count_if(F.col("earlier") != F.struct(*tracked_columns)).alias(
                "restated"
            ),
        )
    )
    periods = materialize(periods, "periods")
    publication_dates = F.lit(periods.agg(F.collect_set(since)).first()[0]).cast(
        "array<date>"
    )
    dates_in_period = F.filter(
        publication_dates, lambda day: (day >= since) & (until.isNull() | (day < until))
    )
    return (
        periods.withColumn("published_on", F.explode(dates_in_period))
        .groupBy(published_on, "payer_id", "program_year")
        .agg(
            *(F.sum(name).alias(name) for name in ("records", "total")),
            *(
                F.sum(F.col(name) * (published_on == since).cast("int")).alias(name)
                for name in ("added", "restated")
            ),
        )
    )

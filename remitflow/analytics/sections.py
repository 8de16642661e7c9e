"""Compute counts, totals and rankings for multiple report sections in a single pass over the payments."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.amounts import round_to_cents, round_to_dollars
from remitflow.operators.ranking import ranking_order, add_rank

Measure = Literal["cnt", "total"]


@dataclass(frozen=True)
class ReportSection:
    """Configuration for a report section that counts and sums the payments matching ``where``.

    If ``by`` names a grouping column, the section has one row per group, ranked by ``ranked_by``
    and limited to ``top`` rows. Otherwise it has exactly one row, even if no payment matches.
    ``rounded`` rounds amounts to whole dollars before summing. The measure named in ``hide`` is set to null.
    """

    name: str
    where: Column | bool = True
    by: str | None = None
    ranked_by: Measure = "cnt"
    top: int | None = None
    rounded: bool = False
    hide: Measure | None = None


def compute_section_metrics(payments: DataFrame, *sections: ReportSection) -> DataFrame:
    """Compute the (section, rank, label, cnt, total) rows for all sections."""
    section = F.col("section")
    cnt = F.col("cnt")
    total = F.col("total")
    score = F.when(section.ranked_by == "cnt", cnt).otherwise(round_to_cents(total))
    section_totals = (
        _preaggregate_payments(payments, sections)
        .withColumn(
            "section", F.explode(F.array(*map(_build_section_struct, sections)))
        )
        .filter(section.isNotNull())
        .groupBy("section")
        .agg(
            F.sum(cnt).alias("cnt"),
            F.sum(
                F.when(section.rounded, F.col("rounded_total")).otherwise(total)
            ).alias("total"),
        )
        .withColumn("label", section.label)
    )
    return (
        add_rank(section_totals, ranking_order(score, "label"), within=["section.name"])
        .filter(section.top.isNull() | (F.col("rank") <= section.top))
        .select(
            section["name"].alias("section"),
            "rank",
            "label",
            *(
                F.when(~section.hide.eqNullSafe(name), F.col(name)).alias(name)
                for name in ("cnt", "total")
            ),
        )
    )


def _preaggregate_payments(
    payments: DataFrame, sections: Sequence[ReportSection]
) -> DataFrame:
    """Pre-aggregate payments to a few thousand rows, with a boolean column per section marking filter matches."""
    group_cols = sorted({section.by for section in sections} - {None})
    aggregated = payments.groupBy(
        *group_cols, *(F.lit(section.where).alias(section.name) for section in sections)
    ).agg(
        F.count("*").alias("cnt"),
        F.sum("amount").alias("total"),
        F.sum(round_to_dollars(F.col("amount"))).alias("rounded_total"),
    )
    # A zero-count placeholder ensures every ungrouped section returns a row, even if no payment matches.
    placeholder_row = payments.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("cnt"),
        *(F.lit(section.by is None).alias(section.name) for section in sections),
    )
    return aggregated.unionByName(placeholder_row, allowMissingColumns=True)


def _build_section_struct(section: ReportSection) -> Column:
    """Build a struct of the section's settings and the row's group label, or null if the row does not match."""
    section_struct = F.struct(
        F.lit(section.name).alias("name"),
        (F.col(section.by) if section.by else F.lit(None))
        .cast("string")
        .alias("label"),
        F.lit(section.ranked_by).alias("ranked_by"),
        F.lit(section.top).cast("int").alias("top"),
        F.lit(section.rounded).alias("rounded"),
        F.lit(section.hide).cast("string").alias("hide"),
    )
    return F.when(F.col(section.name), section_struct)

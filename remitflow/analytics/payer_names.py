"""Entity resolution for payer names: spelling variants, fuzzy matches and corporate families."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions.text import filled, normalize_company_name, null_if_empty
from remitflow.operators.columns import computed_once
from remitflow.operators.components import connected_components
from remitflow.operators.edit_distance import find_similar_name_pairs
from remitflow.operators.joins import join_summary
from remitflow.sources.scratch import materialize


def find_spelling_variants(payments: DataFrame) -> DataFrame:
    """Map each payer name to its most frequent spelling, ignoring differences in case, spacing and punctuation."""
    name_window = Window.partitionBy("name").orderBy(F.desc("cnt"), "payer")
    name_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _get_normalized_spellings(payments).select(
        "payer",
        "cnt",
        F.first("payer").over(name_window).alias("canonical_payer"),
        F.count("*").over(name_window).alias("spellings"),
        F.sum("total").over(name_window).alias("group_total"),
    )


def find_fuzzy_matches(payments: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pair normalized names by edit distance to find possible misspellings, with each name's payment count."""
    names = materialize(
        _get_normalized_spellings(payments)
        .groupBy("name")
        .agg(F.sum("cnt").alias("cnt")),
        "names",
    )
    pairs = find_similar_name_pairs(names, max_distance)
    for side in "ab":
        pairs = join_summary(
            pairs, names.toDF(f"name_{side}", f"cnt_{side}"), [f"name_{side}"]
        )
    return pairs


def group_related_companies(records: DataFrame) -> DataFrame:
    """Group company names into connected components by shared payer id and payer-submitter relationships.

    Each family is identified by its lexicographically smallest name.
    """
    columns = (
        null_if_empty(F.col(name)).alias(name)
        for name in ("payer", "submitter", "payer_id")
    )
    payer_submitters = materialize(records.select(*columns).distinct(), "names")
    # Linking each name to the smallest name for its payer id connects them all without generating every pair.
    min_names = (
        payer_submitters.filter(filled("payer_id"))
        .groupBy("payer_id")
        .agg(F.min("payer").alias("namesake"))
    )
    related_name = F.explode(F.array("submitter", "namesake")).alias("other")
    edges = join_summary(payer_submitters, min_names, ["payer_id"], "left").select(
        "payer", related_name
    )
    components = connected_components(edges, "payer", "other")

    nodes = (
        payer_submitters.select(F.explode(F.array("payer", "submitter")).alias("node"))
        .dropna()
        .distinct()
    )
    members = nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    non_root_counts = components.groupBy("root").agg(F.count("*").alias("relatives"))
    return join_summary(members, non_root_counts, ["root"], "left").select(
        F.col("node").alias("company_name"),
        F.col("root").alias("family"),
        (F.coalesce("relatives", F.lit(0)) + 1).alias("family_size"),
    )


def _get_normalized_spellings(payments: DataFrame) -> DataFrame:
    """Aggregate by payer, then add the normalized ``name`` so it is computed per spelling rather than per payment."""
    spellings = payments.groupBy("payer").agg(
        F.count("*").alias("cnt"), F.sum("amount").alias("total")
    )
    return computed_once(
        spellings, "name", normalize_company_name(F.col("payer"))
    ).filter(filled("name"))

"""Benchmark payer lookups with and without the payer index."""

import time
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.analytics.lookups import build_payer_lookups
from remitflow.sources.index import SecondaryIndex

_COMPARISON_SCHEMA = """lookup_name string, table_matches bigint, table_rows_read bigint, table_ms bigint,
    index_matches bigint, index_rows_read bigint, index_ms bigint"""


class QueryCost(NamedTuple):
    matches: int
    rows_read: int
    elapsed_ms: int


def measure_query_cost(query: DataFrame) -> QueryCost:
    """Fully execute a query and return its cost. ``rows_read`` counts rows decoded after row group and page pruning."""
    execution = query._jdf.queryExecution()
    start_time = time.monotonic()
    matches = execution.toRdd().count()
    elapsed = time.monotonic() - start_time
    return QueryCost(
        matches, _count_rows_read(execution.executedPlan()), round(elapsed * 1000)
    )


def compare_lookups(index: SecondaryIndex) -> DataFrame:
    """Run each payer lookup on the table and on its index, and return one row per lookup with both costs."""
    table_queries = build_payer_lookups(index.table.read())
    index_queries = build_payer_lookups(index.read())
    costs = [
        (
            name,
            *measure_query_cost(table_queries[name]),
            *measure_query_cost(index_queries[name]),
        )
        for name in table_queries
    ]
    comparison = index.table.spark.createDataFrame(costs, _COMPARISON_SCHEMA)
    return comparison.withColumn(
        "share_read", F.try_divide("index_rows_read", "table_rows_read")
    )


def _count_rows_read(plan: JavaObject) -> int:
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return _count_rows_read(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return _count_rows_read(plan.plan())
    if node_name.startswith("Scan"):
        return plan.metrics().apply("numOutputRows").value()
    children = plan.children()
    return sum(_count_rows_read(children.apply(n)) for n in range(children.size()))

"""Secondary indexes, stored as covering copies of a keyed table sorted by another column.

Parquet stores min/max statistics for each row group and page, so a point lookup reads only the
parts of the index that can contain the value. The table key is the secondary sort column, which
lets a heavily skewed value span multiple files.
"""

from collections.abc import Callable, Sequence
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from remitflow.sources.commits import BatchId
from remitflow.sources.keyed_table import KeyedTable

Query = Callable[[DataFrame], DataFrame]


class SecondaryIndex:
    """An index registered with its base table, so that every write to the table also updates the index."""

    def __init__(self, table: KeyedTable, location: str):
        self.table = table
        self.entries = KeyedTable(table.spark, location)
        if self.entries.last_batch(table.location) < 0:
            raise ValueError(f"{location} is not a finished index of {table.location}")

    @classmethod
    def create(
        cls,
        table: KeyedTable,
        location: str,
        column: str,
        include: Sequence[str] | None = None,
    ) -> Self:
        """Build an ascending index on ``column``, including nulls. ``include`` defaults to all other columns.

        An interrupted build can be retried; a completed index is left unchanged.
        """
        column_names = dict.fromkeys(
            [column, *table.key, *(table.schema.names if include is None else include)]
        )
        schema = StructType([table.schema[name] for name in column_names])
        entries = KeyedTable.create(
            table.spark,
            location,
            schema,
            table.key,
            [column, *table.key],
            exist_ok=True,
        )
        if entries.is_new():
            version = table.version()
            entries.fill(
                table.read(version), table.size(), BatchId(table.location, version)
            )
        index = cls(table, location)
        table.add_index(entries.location)
        return index

    def sync(self) -> None:
        """Apply pending table changes. A no-op unless a writer stopped between updating the table and the index."""
        self.entries.follow(self.table)

    def read(self) -> DataFrame:
        """Sync the index and return one entry per table row. Filters on the indexed column skip most files."""
        self.sync()
        return self.entries.read()


def answer(table: KeyedTable, query: Query) -> DataFrame:
    """Run a query on a suitable covering index to reduce scan cost, falling back to the base table.

    An index is used if it covers all columns that the query reads, and the query either filters on the indexed
    column or reads only that column.
    """
    indexes = [SecondaryIndex(table, location) for location in table.indexes()]
    if indexes:
        read_cols, filter_cols = _get_scan_columns(
            query(table.spark.read.schema(table.schema).parquet())
        )
        for index in indexes:
            column = index.entries.sort_by[0]
            if read_cols <= set(index.entries.schema.names) and (
                column in filter_cols or read_cols == {column}
            ):
                return query(index.read().to(table.schema))
    return query(table.read())


def _get_scan_columns(df: DataFrame) -> tuple[set[str], set[str]]:
    """Return the columns read and the columns filtered on by the file scans in the physical plan of ``df``."""
    execution = df._jdf.queryExecution()
    read_cols = set()
    filter_cols = set()
    # Subquery scans are planned later, so the columns cannot be determined for a query that has subqueries.
    if not execution.optimizedPlan().subqueriesAll().isEmpty():
        return read_cols, filter_cols
    for leaf in _seq_to_list(execution.sparkPlan().collectLeaves()):
        if leaf.getClass().getSimpleName() == "FileSourceScanExec":
            read_cols.update(leaf.requiredSchema().fieldNames())
            for condition in _seq_to_list(leaf.dataFilters()):
                filter_cols.update(
                    column.name()
                    for column in _seq_to_list(condition.references().toSeq())
                )
    return read_cols, filter_cols


def _seq_to_list(scala_seq: JavaObject) -> list[JavaObject]:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]

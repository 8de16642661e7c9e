"""Continuous queries that are re-evaluated whenever an ingest updates the table."""

import logging

from remitflow.sources.index import Query, answer
from remitflow.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)


class ContinuousQuery:
    """An ingest follower whose result (``answer``) and row count (``rows``) reflect exactly the completed batches."""

    def __init__(self, table: KeyedTable, query: Query):
        self._table, self._question = table, query
        self.sync()

    def sync(self) -> None:
        self.answer = answer(self._table, self._question)
        self.rows = self.answer.count()
        log.info(
            "the standing question on %s has %d rows", self._table.location, self.rows
        )

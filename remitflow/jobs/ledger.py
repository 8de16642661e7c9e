"""Incremental file loading, with a ledger of per-file load metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.jobs.file_load import ValidatedBatch, validate
from remitflow.operators.columns import union_with_label
from remitflow.operators.joins import anti_join
from remitflow.sources.commits import BatchId
from remitflow.sources.keyed_table import KeyedTable, build_signed_changes

_LEDGER_SCHEMA = "file_id bigint, status string, records bigint, keys_inserted bigint, keys_replaced bigint, run bigint"


class LoadLedger:
    """Tracks the files that the strict load has processed for a table, with one entry per file.

    A run writes its ledger entries before its records, but the entries become visible only once the run is
    committed to the table. A failure between the two writes loses no file, and no completed file is loaded twice.
    """

    def __init__(self, table: KeyedTable, location: str):
        self._table = table
        self._entries = KeyedTable.create(
            table.spark, location, _LEDGER_SCHEMA, ["file_id"], exist_ok=True
        )

    def read(self) -> DataFrame:
        """Return the committed entries, with metrics as if files were loaded one at a time in ``file_id`` order."""
        return self._entries.read().filter(F.col("run") <= self._last_run()).drop("run")

    def pending(self, df: DataFrame) -> DataFrame:
        """Return the lines or catalogue entries whose ``file_id`` has not been processed yet."""
        return anti_join(df, self.read(), ["file_id"])

    def load_new(self, lines: DataFrame) -> None:
        """Load or reject each file in ``lines`` that no earlier run has processed."""
        pending_lines = self.pending(lines)
        min_file_id = pending_lines.agg(F.min("file_id")).first()[0]
        if min_file_id is None:
            return
        # New files have the highest ids, so this lower bound lets the scan skip the text of older files.
        batch = validate(pending_lines.filter(F.col("file_id") >= min_file_id))
        run_id = self._last_run() + 1
        uncommitted = self._entries.read().filter(F.col("run") >= run_id)
        self._entries.apply_changes(
            build_signed_changes(
                uncommitted, self._figures(batch).withColumn("run", F.lit(run_id))
            )
        )
        batch.store(self._table, BatchId(self._entries.location, run_id))

    def _last_run(self) -> int:
        return self._table.last_batch(self._entries.location)

    def _figures(self, batch: ValidatedBatch) -> DataFrame:
        """Compute per-file metrics. A key not yet in the table counts as an insert for the first file containing it."""
        file_keys = batch.records.select("file_id", "_id").distinct()
        existing_keys = self._table.lookup(batch.records.select("_id")).select(
            "_id", F.lit(True).alias("stored")
        )
        inserted_keys = (
            file_keys.unionByName(existing_keys, allowMissingColumns=True)
            .groupBy("_id")
            .agg(F.min("file_id").alias("file_id"), F.count("stored").alias("stored"))
            .filter(F.col("stored") == 0)
        )
        label = F.col("part")
        combined = union_with_label(
            {"verdict": batch.verdicts, "key": file_keys, "inserted": inserted_keys},
            "part",
        )
        return combined.groupBy("file_id").agg(
            F.when(F.bool_or("accepted"), "loaded")
            .otherwise("refused")
            .alias("status"),
            F.max("records").alias("records"),
            F.count_if(label == "inserted").alias("keys_inserted"),
            (F.count_if(label == "key") - F.count_if(label == "inserted")).alias(
                "keys_replaced"
            ),
        )

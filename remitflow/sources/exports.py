"""Payment exports for downstream systems: JSON Lines and Parquet partitioned by month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from remitflow.functions.dates import parse_date
from remitflow.schemas import PAYMENT_SCHEMA, PAYMENT_COLUMNS
from remitflow.sources.filesystem import FileSystem, NumberedEntries

UNDATED = "undated"
_PARTITIONED_SCHEMA = StructType(
    [
        *PAYMENT_SCHEMA.fields,
        StructField("pay_month", StringType()),
        StructField("edition", LongType()),
    ]
)


def write_json_documents(payments: DataFrame, output_dir: str) -> None:
    """Write payments to a new directory as UTF-8 JSON Lines, omitting null fields."""
    payments.select(*PAYMENT_COLUMNS).write.json(output_dir, ignoreNullFields=True)


def read_json_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read JSON Lines with the payment schema. Unknown fields are ignored; a malformed line fails the read."""
    return spark.read.json(input_dir, schema=PAYMENT_SCHEMA, mode="FAILFAST")


def pay_month() -> Column:
    """Return a payment's partition value: its month as yyyy-MM, or 'undated' if it has no valid date."""
    date = F.col("date_payment")
    year_month = F.concat_ws("-", date.substr(7, 4), date.substr(1, 2))
    return F.when(parse_date(date).isNotNull(), year_month).otherwise(UNDATED)


class MonthlyPartitions:
    """Payments stored in versioned partitions under ``pay_month=yyyy-MM/edition=N``.

    Overwriting a month adds a new version (``edition``) to that partition and leaves the others
    unchanged. The new version atomically replaces the old one on commit, so readers never see
    missing or duplicate rows. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._files = FileSystem(spark, location)
        self._begun = NumberedEntries(self._files, f"{location}/_editions", ".begun")
        self._complete = NumberedEntries(
            self._files, f"{location}/_editions", ".complete"
        )

    def write(self, payments: DataFrame) -> None:
        """Create or overwrite the partition for each month present in ``payments``."""
        self._finish(self._write_edition(payments.withColumn("pay_month", pay_month())))

    def replace_month(self, payments: DataFrame, month: str) -> None:
        """Overwrite one month's partition with the matching rows of ``payments``, even if there are none."""
        if month != UNDATED:
            # This filter can be pushed down to the scan, which avoids parsing dates for other months.
            date = F.col("date_payment")
            payments = payments.filter(
                date.startswith(month[5:]) & date.endswith(month[:4])
            )
        version = self._write_edition(
            payments.withColumn("pay_month", pay_month()).filter(
                F.col("pay_month") == month
            )
        )
        self._files.make_folder(f"{self.location}/pay_month={month}/edition={version}")
        self._finish(version)

    def months(self) -> list[str]:
        return self._values(self.location, "pay_month")

    def read(self, *months: str) -> DataFrame:
        """Read the latest committed version of ``months`` (default: all), including the ``pay_month`` column."""
        paths = [
            path for path in map(self._current_folder, months or self.months()) if path
        ]
        return (
            self.spark.read.schema(_PARTITIONED_SCHEMA)
            .option("basePath", self.location)
            .parquet(*paths)
            .drop("edition")
        )

    def _write_edition(self, df: DataFrame) -> int:
        version = self._begun.last() + 1
        self._files.write_text(self._begun.path(version), "")
        # Rebalancing keeps the file count per month low while splitting months that are too large for one task.
        rebalanced = df.select(*PAYMENT_COLUMNS, "pay_month").hint(
            "rebalance", "pay_month"
        )
        writer = rebalanced.withColumn("edition", F.lit(version)).write
        writer.parquet(
            self.location, mode="append", partitionBy=["pay_month", "edition"]
        )
        return version

    def _finish(self, version: int) -> None:
        self._files.write_text(self._complete.path(version), "")

    def _current_folder(self, month: str) -> str | None:
        partition_dir = f"{self.location}/pay_month={month}"
        for version in sorted(
            map(int, self._values(partition_dir, "edition")), reverse=True
        ):
            if self._files.exists(self._complete.path(version)):
                return f"{partition_dir}/edition={version}"
        return None

    def _values(self, parent_dir: str, partition_column: str) -> list[str]:
        prefix = f"{partition_column}="
        return [
            name.removeprefix(prefix)
            for name in self._files.names_in(parent_dir)
            if name.startswith(prefix)
        ]

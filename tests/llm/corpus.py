"""Test document builders. All texts, including malformed ones, are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    anchor block copies count digest head host id ids key label length path rank root row row_key salt score
    size start verdict weight winner words
""".split()


def generate_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate a text of random words. Texts with different seeds share almost no shingles."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(num_words)
    )


LONG_TEXT = generate_random_text(-1, 150_000)
# Null and empty values, a very long text, a duplicate row, and one id with two texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, LONG_TEXT),
    (5, "twice the same row"),
    (5, "twice the same row"),
    (6, "one id"),
    (6, "with two texts"),
    (None, "no id at all"),
    (None, None),
    (7, "\x00 𝒜 é 日本語 \N{NO-BREAK SPACE}"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with the operators' internal names."""
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        pa.schema({"doc_id": "int64", "text": "string"}),
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def labels(spark: SparkSession, values: Iterable, label_type: str = "int") -> DataFrame:
    """Build a (doc_id, label) DataFrame with sequential ids starting at 0."""
    values = list(values)
    table = pa.table(
        {"doc_id": pa.array(range(len(values)), pa.int64()), "label": values}
    )
    return spark.createDataFrame(table, f"doc_id long, label {label_type}")


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "labels"):
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return conn.execute(statement).fetchall()

"""The composite payment key: physician id, date and record id, joined by underscores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "_"
NULL_PART = "null"


def concat_key_parts(*parts: Column) -> Column:
    """Concatenate key parts, replacing nulls with a placeholder so that the key itself is never null."""
    return F.concat_ws(
        SEPARATOR, *(F.coalesce(part, F.lit(NULL_PART)) for part in parts)
    )


def payment_key() -> Column:
    """Build a row's ``_id``. The physician id comes first so that each physician's payments sort together."""
    return concat_key_parts(
        F.col("physician_id"), F.col("date_payment"), F.col("record_id")
    )


def extract_first_key_part(key: Column) -> Column:
    """Return the key up to its first separator: the physician id, or its prefix if the id contains a separator."""
    return F.substring_index(key, SEPARATOR, 1)


def extract_record_id(key: Column) -> Column:
    """Return the record id at the end of a key, or null if the key has none."""
    last_part = F.substring_index(key, SEPARATOR, -1)
    return F.when(key.contains(SEPARATOR) & ~last_part.isin("", NULL_PART), last_part)

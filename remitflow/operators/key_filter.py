"""Pre-filter a large table to reduce the shuffle when the join keys are too large to broadcast.

A blocked Bloom filter of about two bytes per key is broadcast instead of the keys. Each key's hash
selects one block of eight words and sets one bit in each word.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Gives a false positive rate of about 1%.
KEYS_PER_BLOCK = 48
# Caps the filter at about 64 MB. Additional keys raise the false positive rate, so more rows reach the join.
MAX_BLOCKS = 700_000

_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]


class KeyFilterResult(NamedTuple):
    """Bloom filter output: ``candidates`` holds all matches plus false positives; ``others`` holds the rest."""

    candidates: DataFrame
    others: DataFrame


def split_by_key_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> KeyFilterResult:
    """Split ``df`` at scan time into possible matches for ``keys`` and definite non-matches. Matching is null-safe.

    Remove false positives with an inner or outer join. Catalyst would push a semi or anti join below the filter.
    """
    key_schema = df.select(*on).union(keys.select(*on)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    num_blocks = min(1 + keys.count() // KEYS_PER_BLOCK, MAX_BLOCKS)
    masks = {
        word: F.expr(f"shiftleft(1L, int(shiftright(_hash, {16 + 6 * i}) & 63))")
        for i, word in enumerate(_WORD_COLUMNS)
    }

    def add_hash_columns(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_hash", key_hash).withColumn(
            "_block", F.pmod("_hash", F.lit(num_blocks))
        )

    # Repartition before aggregating; otherwise each task would shuffle a partial aggregate for nearly every block.
    by_block = (
        add_hash_columns(keys)
        .select("_block", "_hash")
        .repartition("_block")
        .groupBy("_block")
    )
    bloom_filter = by_block.agg(
        *(F.bit_or(mask).alias(word) for word, mask in masks.items())
    )
    probed = add_hash_columns(df).join(F.broadcast(bloom_filter), "_block", "left")
    might_match = F.coalesce(
        reduce(
            and_, (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
        ),
        F.lit(False),
    )
    return KeyFilterResult(
        probed.filter(might_match).select(*df.columns),
        probed.filter(~might_match).select(*df.columns),
    )

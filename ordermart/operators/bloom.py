"""A blocked Bloom filter stored as a table, so that it scales with the data.

Each key sets one bit in each of the eight 64-bit words of a single block (Putze, Sanders and
Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). Each block is one row, so building
the filter is an aggregation and probing it is an equi-join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.schemas import LONG, columns

_WORDS = [f"word_{i}" for i in range(8)]

BLOOM_SCHEMA = columns(block_no=LONG, block_count=LONG, **dict.fromkeys(_WORDS, LONG))

# With 80-byte rows this uses 3.3 bytes per key, with a false positive rate of about 2 in 10,000.
KEYS_PER_BLOCK = 24


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over the values of ``key`` and return its non-empty blocks."""
    block_count = max(1, math.ceil(df.count() / KEYS_PER_BLOCK))
    return df.groupBy(_block_no(key, block_count).alias("block_no")).agg(
        F.lit(block_count).cast("long").alias("block_count"),
        *(F.expr(f"bit_or({_bit_mask_sql(key, word)})").alias(word) for word in _WORDS),
    )


def with_membership(
    df: DataFrame, key: str, blocks: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column``: true if the filter might contain the key, false if it definitely doesn't."""
    block_count = blocks.agg(F.max("block_count")).first()[0] or 1
    all_bits_set = " AND ".join(
        f"({word} & {_bit_mask_sql(key, word)}) <> 0" for word in _WORDS
    )
    return (
        df.withColumn("block_no", _block_no(key, block_count))
        .join(blocks, "block_no", "left")
        .select(
            *df.columns, F.expr(f"coalesce({all_bits_set}, false)").alias(output_column)
        )
    )


def _block_no(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(block_count))


def _bit_mask_sql(key: str, word: str) -> str:
    """Return SQL for the key's bit mask in ``word``, derived from six bits of a second hash."""
    position = f"shiftright(xxhash64({key}, 1), {6 * _WORDS.index(word)}) & 63"
    return f"shiftleft(1L, CAST({position} AS int))"

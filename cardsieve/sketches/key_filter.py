"""A blocked Bloom filter stored as a table, so it can scale beyond the memory of a single machine.

Each key hashes to one block of eight 64-bit words and sets one bit per word (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). Building takes one aggregation and probing takes one join. At 32 keys per
block, the filter uses about 2.25 bytes per key and has a false positive rate of about 0.1%.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.joins import lookup_join

WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32


def build_bloom_filter(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over `key_cols`, with one row per `block` holding its `words` and the `block_count`."""
    block_count = max(math.ceil(df.count() / KEYS_PER_BLOCK), 1)
    return df.groupBy(_block_index(key_cols, block_count)).agg(
        F.lit(block_count).cast("long").alias("block_count"),
        F.array(*map(F.bit_or, _bit_masks(key_cols))).alias("words"),
    )


def probe_bloom_filter(
    df: DataFrame,
    key_cols: Sequence[str],
    bloom_filter: DataFrame,
    output_col: str = "maybe_stored",
) -> DataFrame:
    """Add a boolean column that is true for every key in `bloom_filter`, with rare false positives."""
    block_count = (bloom_filter.select("block_count").first() or [1])[0]
    bits_set = (
        F.col("words")[index].bitwiseAND(mask) != 0
        for index, mask in enumerate(_bit_masks(key_cols))
    )
    joined = lookup_join(
        df.select("*", _block_index(key_cols, block_count)),
        bloom_filter,
        ["block"],
        "left",
    )
    return joined.select(
        *df.columns,
        F.coalesce(reduce(operator.and_, bits_set), F.lit(False)).alias(output_col)
    )


def _block_index(key_cols: Sequence[str], block_count: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), *key_cols), F.lit(block_count)).alias(
        "block"
    )


def _bit_masks(key_cols: Sequence[str]) -> list[Column]:
    """Return a single-bit mask per word, each derived from a separate 6-bit slice of the key's hash."""
    key_hash = F.xxhash64(F.lit("bits"), *key_cols)
    positions = (
        F.shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(WORDS_PER_BLOCK)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]

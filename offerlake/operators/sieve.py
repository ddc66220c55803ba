"""Bloom filter for discarding non-matching wide rows before a shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit cells in the broadcast Bloom filter.
MAX_CELLS = 1 << 20

_KEYS_PER_CELL = 4
_BITS_PER_KEY = 4


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, n_keys: int) -> DataFrame:
    """Keep the rows of `df` that may match `keys_df` on its columns, without shuffling `df`.

    The Bloom filter is sized for `n_keys` and has no false negatives. The false positive rate is
    about 1 in 200 up to four million keys and 1 in 6 at sixteen million. An exact join must follow.
    """
    key_hash = xxhash64(*keys_df.columns)
    n_cells = min(n_keys // _KEYS_PER_CELL + 1, MAX_CELLS)
    cell_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(n_cells))

    def build_bit_mask(index: int) -> Column:
        bit_position = shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_position)

    mask = reduce(
        lambda left, right: left.bitwiseOR(right),
        map(build_bit_mask, range(_BITS_PER_KEY)),
    )
    bloom_filter = keys_df.groupBy(cell_index.alias("_cell")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (cell_index == col("_cell")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")

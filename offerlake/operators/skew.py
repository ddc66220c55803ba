"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from offerlake.sources.scratch import materialize

MAX_HOT_KEYS = 10_000
# Keys with at most this many rows are not salted and are processed by a single task.
ROWS_PER_SALT = 100_000


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    weight: str,
    spread: Column,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left-join `rows` to a narrow lookup `table` with one row per key, avoiding key skew.

    The `weight` column holds each key's row count. A table of up to `hot_keys` entries is broadcast
    in full, with no shuffle. Otherwise only entries above 1 / `hot_keys` of the total weight are
    broadcast, which is always fewer than `hot_keys`. Rows matched by the broadcast are then salted
    with `spread` so that they do not skew the shuffle join for the remaining rows.
    """
    value_struct = struct(*(name for name in table.columns if name not in keys))
    # Materialise the salt, or the optimiser would remove the constant from the join keys.
    table = materialize(table.withColumn("_salt", lit(0).cast("long")))
    n_entries, total_weight = _get_count_and_weight(table, weight)
    hot_df = (
        table
        if n_entries <= hot_keys
        else table.where(col(weight) > total_weight // hot_keys)
    )
    joined_df = rows.join(
        broadcast(hot_df.select(*keys, value_struct.alias("_hot"))), list(keys), "left"
    )
    if n_entries > hot_keys:
        salt = when(col("_hot").isNotNull(), xxhash64(spread)).otherwise(0)
        fallback_df = table.select(*keys, "_salt", value_struct.alias("_other")).hint(
            "merge"
        )
        joined_df = joined_df.withColumn("_salt", salt).join(
            fallback_df, [*keys, "_salt"], "left"
        )
        joined_df = joined_df.withColumn("_hot", coalesce("_hot", "_other"))
    return joined_df.select(*rows.columns, "_hot.*")


def join_salted(
    rows: DataFrame,
    table: DataFrame,
    counts: DataFrame,
    spread: Column,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner- or left-join `rows` to a `table` that may have several rows per key, salting hot keys.

    `counts` holds the join keys and the `count` of `rows` for each. A key gets one salt per
    `rows_per_salt` rows, or per 1 / `hot_keys` of all skewed keys' rows if that is larger, so fewer
    than `hot_keys` keys are broadcast. Rows are assigned a salt by hashing `spread`, and `table`
    rows are replicated across all salts. Inaccurate counts affect performance, not correctness.
    """
    keys = counts.drop("count").columns
    skewed_df = materialize(counts.where(col("count") > rows_per_salt))
    bucket_size = max(
        _get_count_and_weight(skewed_df, "count")[1] // hot_keys, rows_per_salt
    )
    hot_df = skewed_df.select(
        *keys, ceil(col("count") / bucket_size).alias("_salts")
    ).where("_salts > 1")
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_df), keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = add_salt(rows, pmod(xxhash64(spread), n_salts))
    # Force a sort-merge join: Spark would base a broadcast on the table's size before replication.
    replicated_df = add_salt(table, explode(sequence(lit(0), n_salts - 1))).hint(
        "merge"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _get_count_and_weight(table: DataFrame, weight: str) -> tuple[int, int]:
    """Return the table's row count and the sum of its `weight` column."""
    n_entries, total_weight = table.agg(count("*"), F.sum(weight)).first()
    return n_entries, total_weight or 0

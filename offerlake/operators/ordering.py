"""Row numbers and exact quantiles that scale to groups of any size.

A window or `percentile` processes each group in a single task. Here each group is split into range
buckets (`_band`) that are sorted independently; only the bucket sizes are combined per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    expr,
    lit,
    posexplode,
    spark_partition_id,
)

from offerlake.sources.scratch import materialize

# Values with a relative difference above 1 / 64 (about 1.6%) fall into different buckets.
_BUCKETS_PER_LOG_UNIT = 64


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column | None = None,
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    `bucket` must be non-decreasing along `order_by`. If omitted, range partitioning produces
    buckets of roughly equal size. These are materialised, as resampling would change their bounds.
    """
    if bucket is None:
        partitioned_df = df.repartitionByRange(*keys, *order_by)
        bucketed_df = materialize(
            partitioned_df.withColumn("_band", spark_partition_id())
        )
    else:
        bucketed_df = df.withColumn("_band", bucket)
    return _with_position(bucketed_df.withColumn("_weight", lit(1)), keys, order_by)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Compute each named quantile (column, p) of a double column, and `value_count`, per group.

    Quantile p lies at index p * (n - 1) of the sorted non-null values, interpolated linearly.
    Duplicate values are aggregated into counts before the shuffle, so frequent values cause no skew.
    """
    columns = list(dict.fromkeys(column for column, _ in quantiles.values()))
    values = df.select(*keys, posexplode(array(*columns)).alias("series", "value"))
    counts = values.where("value IS NOT NULL").groupBy(*keys, "series", "value").count()
    bucket = expr(
        f"bigint(signum(value) * log1p(abs(value)) * {_BUCKETS_PER_LOG_UNIT})"
    )
    bucketed_df = counts.withColumns({"_band": bucket, "_weight": col("count")})
    ranked_df = _with_position(bucketed_df, [*keys, "series"], ["value"])

    def value_at(column: str, index: str) -> str:
        covers_index = f"{index} >= position - count AND {index} < position"
        return (
            f"max(IF(series = {columns.index(column)} AND {covers_index}, value, NULL))"
        )

    def interpolate_quantile(column: str, p: float) -> Column:
        index = f"double({p}) * (group_size - 1)"
        lower = value_at(column, f"floor({index})")
        upper = value_at(column, f"ceil({index})")
        fraction = f"max(IF(series = {columns.index(column)}, {index} % 1, NULL))"
        return expr(f"{lower} + ({upper} - {lower}) * {fraction}")

    return ranked_df.groupBy(*keys).agg(
        F.max("group_size").alias("value_count"),
        *(
            interpolate_quantile(*quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )


def _with_position(
    bucketed_df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `group_size` and `position`, the running sum of `_weight` by `_band`, then `order_by`."""
    bucket_sizes = bucketed_df.groupBy(*keys, "_band").agg(
        F.sum("_weight").alias("_weight")
    )
    group_window = Window.partitionBy(*keys)
    # Prepend an offset row to each bucket, holding the total weight of all preceding buckets.
    offsets = bucket_sizes.withColumns(
        {
            "_weight": F.sum("_weight").over(group_window.orderBy("_band"))
            - col("_weight"),
            "_group_size": F.sum("_weight").over(group_window),
        }
    )
    running_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(desc_nulls_last("_group_size"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed_df.unionByName(offsets, allowMissingColumns=True)
        .withColumns(
            {
                "position": F.sum("_weight").over(running_window),
                "group_size": F.max("_group_size").over(running_window),
            }
        )
        .where("_group_size IS NULL")
        .drop("_band", "_weight", "_group_size")
    )

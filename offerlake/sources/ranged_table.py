"""A stored table for merges by id, range-partitioned into partitions of bounded size."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, rand, spark_partition_id, when

from offerlake.functions.lists import literal_list, with_bucket_index
from offerlake.sources.stored_table import (
    PERIOD,
    UNDATED,
    StoredTable,
    get_folder_period,
)

ROWS_PER_PARTITION = 200_000

# Rows sampled per partition to choose range boundaries. Sizes are accurate to about an eighth.
_SAMPLES_PER_PARTITION = 64
# Skip the shuffle if writing as is would produce at most this many files per full partition.
_FILES_PER_PARTITION = 3


class RangePartitionedTable(StoredTable):
    """A table with about `part_rows` rows per folder, each named after its integer `key` range.

    A merge scans only partitions whose range covers one of its ids and rewrites only those with
    a match. Its cost scales with the change rather than the table, whatever the id distribution.
    Writes scan the input twice, the first time reading only the keys to choose range boundaries.
    The input is shuffled only if a partition's ids are spread across many tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        part_rows: int = ROWS_PER_PARTITION,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = key
        self.part_rows = part_rows

    def folders_for(self, keys_df: DataFrame) -> list[str]:
        """Return the active folders that may contain the ids in `keys_df`."""
        folders = self.folders()
        if not folders or self.key not in keys_df.columns:
            return folders
        ranges = {folder: _parse_id_range(folder) for folder in folders}
        # The boundaries of all ranges split the id space into buckets, identified by index.
        bounds = sorted(
            {bound for low, high in ranges.values() for bound in (low, high + 1)}
            - {2**63}
        )
        buckets_df = with_bucket_index(keys_df, "_stretch", bounds, self.key).select(
            "_stretch"
        )
        key_buckets = sorted(bucket for (bucket,) in buckets_df.distinct().collect())

        def overlaps_keys(low: int, high: int) -> bool:
            first = bisect_right(bounds, low)
            last = bisect_right(bounds, high)
            return bisect_left(key_buckets, first) < bisect_right(key_buckets, last)

        return [folder for folder in folders if overlaps_keys(*ranges[folder])]

    def _laid_out(self, df: DataFrame) -> DataFrame:
        stride = min(_SAMPLES_PER_PARTITION, self.part_rows)
        sampled_key = when(rand(0) < stride / self.part_rows, col(self.key)).alias(
            "drawn"
        )
        task_stats = (
            df.select(self.key, sampled_key, spark_partition_id().alias("task"))
            .groupBy("task")
            .agg(
                F.min(self.key).alias("low"),
                F.max(self.key).alias("high"),
                collect_list("drawn").alias("sample"),
            )
            .where("low IS NOT NULL")
            .collect()
        )
        if not task_stats:
            return df.withColumn(PERIOD, lit(UNDATED))
        min_key = min(task.low for task in task_stats)
        max_key = max(task.high for task in task_stats)
        sample = sorted(key for task in task_stats for key in task.sample)

        # Isolate ids that fill half a partition, so changes to adjacent ids do not rewrite them.
        hot_keys = [
            key for key, count in Counter(sample).items() if count > max(stride // 2, 1)
        ]
        after_hot_keys = (key + 1 for key in hot_keys if key < max_key)
        bounds = sorted({min_key, *sample[stride::stride], *hot_keys, *after_hot_keys})
        partition_names = [
            f"ids_{low}_{next_low - 1}"
            for low, next_low in pairwise([*bounds, max_key + 1])
        ]
        bucketed_df = with_bucket_index(df, "_part", bounds, self.key)
        file_count = sum(
            bisect_right(bounds, t.high) - bisect_right(bounds, t.low) + 1
            for t in task_stats
        )
        if file_count > _FILES_PER_PARTITION * (len(sample) // stride):
            bucketed_df = bucketed_df.hint("rebalance", "_part")
        # Add the partition name after the shuffle, as it can be larger than the rest of the row.
        partition_name = literal_list([UNDATED, *partition_names], "string")[
            col("_part")
        ]
        return bucketed_df.withColumn(PERIOD, partition_name).drop("_part")


def _parse_id_range(folder: str) -> tuple[int, int]:
    """Parse the inclusive id range from a folder name, defaulting to the full bigint range."""
    match = re.fullmatch(r"ids_(-?\d+)_(-?\d+)", get_folder_period(folder))
    return (int(match[1]), int(match[2])) if match else (-(2**63), 2**63 - 1)

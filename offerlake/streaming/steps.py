"""Incrementally maintain the step ledger from a stream of run events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, inline, struct

from offerlake import schemas
from offerlake.operators.runs import build_step_ledger
from offerlake.sources.ranged_table import ROWS_PER_PARTITION, RangePartitionedTable
from offerlake.sources.scratch import materialize
from offerlake.streaming.runner import process_available_updates

STEP_KEY = ["run_id", "step_name"]


def maintain_step_ledger(
    events: DataFrame, path: str, part_rows: int = ROWS_PER_PARTITION
) -> RangePartitionedTable:
    """Update the step ledger under `path` from a stream of run events and return it.

    An arbitrarily late event can change how start and end events are paired, so the distinct
    events of each run step (one start and one end per attempt) stay in Spark's state store
    indefinitely. A micro-batch looks up only the steps it references and rewrites only the ledger
    partitions that contain them.
    """
    spark = events.sparkSession
    ledger = RangePartitionedTable(
        spark, f"{path}/steps", schemas.STEP_LEDGER, "run_id", part_rows
    )
    event_struct = struct(*events.drop(*STEP_KEY).columns)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize(batch_df)
        steps = materialize(
            build_step_ledger(batch_df.select(*STEP_KEY, inline("events")))
        )
        ledger.merge(steps, keys=batch_df.select(STEP_KEY))

    events_by_step = events.groupBy(STEP_KEY).agg(
        collect_set(event_struct).alias("events")
    )
    process_available_updates(events_by_step, f"{ledger.path}/_state", upsert_batch)
    return ledger

"""Incremental warehouse refresh as files arrive.

Each micro-batch runs `daily_refresh` for the dates its files cover. Every step is idempotent, so
a batch that Spark replays after a restart leaves offers and facts unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offerlake.days import DateRanges
from offerlake.frames import collect_distinct_dates
from offerlake.functions.times import timestamp_literal
from offerlake.operators.dimensions import Dimensions
from offerlake.operators.landing import Landing, select_latest_files
from offerlake.plans.receive import receive_deliveries
from offerlake.plans.refresh import daily_refresh
from offerlake.sources.dataset import Dataset
from offerlake.sources.folder import BATCH_BYTES
from offerlake.sources.json_folder import stream_deliveries
from offerlake.sources.run_log import RunLog
from offerlake.sources.warehouse import Warehouse
from offerlake.streaming.runner import catch_up


def refresh_from_stream(
    warehouse: Warehouse, source: Dataset, dimensions: Dimensions
) -> None:
    """Process landing records added to `source` since the last call through to Gold.

    Producers must register each file in landing_files and then append all its records in one
    write, in arrival order. A micro-batch only identifies the new files, which are read in full,
    so the result does not depend on `source.batch_bytes` or on restarts.
    """

    def refresh_batch(batch_df: DataFrame, _: int) -> None:
        landing = source.landing()
        latest_df = select_latest_files(landing.files)
        names_df = batch_df.select("file_name").distinct()
        # Collects at most one row per portal and day.
        batch_files = latest_df.join(names_df, "file_name", "left_semi").collect()
        if not batch_files:
            return
        # Files that arrived earlier are also complete, even if they are empty or in a later batch.
        cutoff = timestamp_literal(max(file.arrived_at for file in batch_files))
        arrived_df = latest_df.where(col("arrived_at") <= cutoff)
        pending_df = arrived_df.join(
            warehouse.received_files.read(), "file_name", "left_anti"
        )
        days = DateRanges.of(
            [
                *(file.file_date for file in batch_files),
                *collect_distinct_dates(pending_df, "file_date"),
            ]
        )
        complete_landing = Landing(
            arrived_df.select(landing.files.columns), landing.records
        )
        daily_refresh(warehouse, complete_landing, dimensions, days, strict=True)

    catch_up(
        source.stream("landing_records"),
        f"{warehouse.root}/_checkpoints/records",
        refresh_batch,
    )


def refresh_from_folder(
    warehouse: Warehouse,
    root: str,
    dimensions: Dimensions,
    archive_root: str | None = None,
    log: RunLog | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Process JSON files added under `root` since the last call through to Gold.

    Each date's status is recorded in `daily_runs`. A portal with no files for those dates fails its step.
    """
    log = log or warehouse.start_run()

    def refresh_batch(files_df: DataFrame, _: int) -> None:
        days = DateRanges.of(collect_distinct_dates(files_df, "file_date"))
        landing = receive_deliveries(warehouse, root, days, archive_root, log)
        daily_refresh(warehouse, landing, dimensions, days, log, strict=True)

    deliveries_df = stream_deliveries(warehouse.spark, root, batch_bytes)
    catch_up(deliveries_df, f"{warehouse.root}/_checkpoints/deliveries", refresh_batch)

"""Queries on the history of warehouse runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, ifnull, lit

from offerlake.days import ALL_DATES, DateRanges
from offerlake.functions.times import timestamp_literal
from offerlake.operators import runs
from offerlake.operators.audit import get_accepted_loads
from offerlake.operators.normalise import get_accepted_rows
from offerlake.plans.receive import import_external_loads
from offerlake.plans.refresh import (
    daily_refresh,
    refresh_changed_dates,
    get_refresh_summary,
)
from offerlake.plans.runs import finalise_runs
from offerlake.portals import union_portals
from offerlake.sources.dataset import Dataset
from offerlake.sources.scratch import materialize
from offerlake.sources.warehouse import Warehouse


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each run's final status, duration, step counts and first error."""
    warehouse = Warehouse.temporary(spark)
    finalise_runs(warehouse, Dataset(spark, data_dir).table("run_events"))
    return warehouse.runs.read().drop("first_date", "last_date")


def daily_run_status(
    spark: SparkSession, data_dir: str, days: DateRanges = ALL_DATES
) -> DataFrame:
    """Run pending files through the quality gate and return daily source, load and gate statuses."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, data.raw())
    daily_refresh(warehouse, data.landing(), data.dimensions(), days, publish=False)
    latest_df = runs.get_latest_attempts(warehouse.daily_runs.read())
    return latest_df.drop("run_id", "start_time", "end_time")


def refresh_pending_loads(
    spark: SparkSession, data_dir: str, built_before: datetime = datetime(2026, 3, 25)
) -> DataFrame:
    """Run an incremental refresh twice on a stale warehouse and report the changes per date.

    The warehouse is first built from loads before `built_before`; the rest are then imported.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    audit_df = data.table("audit_file_log")
    raw_tables = data.raw()
    dimensions = data.dimensions()
    nonempty_files_df = union_portals(
        get_accepted_rows(raw_tables, get_accepted_loads(audit_df)),
        lambda _: ["bronze_file_id"],
    )
    nonempty_files_df = nonempty_files_df.toDF("portal", "file_id").join(
        dimensions.ids("portal", "portal"), "portal"
    )
    is_initial_load = ifnull(
        col("loaded_at") < timestamp_literal(built_before), lit(False)
    )
    loads_df = materialize(
        audit_df.join(nonempty_files_df.distinct(), "file_id", "left_semi")
    )
    initial_loads_df = loads_df.where(is_initial_load).withColumn(
        "source_file_id", col("file_id")
    )

    def import_loads(join_type: str) -> None:
        rows_by_portal = {
            portal: raw_df.join(
                initial_loads_df.where(col("portal") == portal),
                "source_file_id",
                join_type,
            )
            for portal, raw_df in raw_tables.items()
        }
        import_external_loads(
            warehouse,
            audit_df.join(initial_loads_df, "file_id", join_type),
            rows_by_portal,
        )

    import_loads("left_semi")
    refresh_changed_dates(warehouse, dimensions)
    offers_before_df = warehouse.offers.read()
    runs_before_df = warehouse.daily_runs.read()
    import_loads("left_anti")
    for _ in range(2):
        refresh_changed_dates(warehouse, dimensions)

    def aggregate_by_date(df: DataFrame, date_col: str, *agg_exprs: str) -> DataFrame:
        return df.groupBy(col(date_col).alias("offer_date")).agg(*map(expr, agg_exprs))

    new_runs_df = warehouse.daily_runs.read().join(
        runs_before_df, "run_id", "left_anti"
    )
    result_df = summary_df = get_refresh_summary(warehouse)
    for metrics_df in (
        aggregate_by_date(
            loads_df.where(~is_initial_load), "file_date", "count(*) AS new_loads"
        ),
        aggregate_by_date(
            new_runs_df,
            "run_date",
            "count(*) AS runs",
            "max_by(status, run_id) AS status",
        ),
        aggregate_by_date(offers_before_df, "offer_date", "count(*) AS offers_before"),
    ):
        result_df = result_df.join(metrics_df, "offer_date", "left")
    metric_cols = result_df.columns[len(summary_df.columns) :]
    return result_df.select("offer_date", *metric_cols, *summary_df.columns[1:]).fillna(
        0
    )


def step_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's steps with sequence numbers and timings in the Warsaw time zone."""
    return runs.step_timings(
        runs.build_step_ledger(Dataset(spark, data_dir).table("run_events"))
    )


def failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify failed steps as source, quality gate or other critical failures, with details."""
    return runs.failed_steps(
        runs.build_step_ledger(Dataset(spark, data_dir).table("run_events"))
    )

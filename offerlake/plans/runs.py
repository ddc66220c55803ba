"""Run tracking: record the status of each job run and of each business date it covers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from offerlake import schemas
from offerlake.days import ALL_DATES, DateRanges
from offerlake.frames import collect_distinct_dates, create_local_df, run_concurrently
from offerlake.functions.times import timestamp_literal, utc_now
from offerlake.operators.runs import (
    ERROR,
    PENDING,
    SOURCE_PREFIX,
    get_daily_loads,
    get_daily_outcomes,
    get_daily_step_statuses,
    get_run_outcomes,
)
from offerlake.portals import PORTALS
from offerlake.sources.run_log import RunLog
from offerlake.sources.stored_table import StoredTable
from offerlake.sources.warehouse import Warehouse

# Step name used to log failures raised outside any other step.
RUN_LEVEL_STEP = "run"


@contextmanager
def recorded_run(
    warehouse: Warehouse, dates: DateRanges = ALL_DATES
) -> Iterator[RunLog]:
    """Insert a PENDING run into `runs`, yield its log, and always finalise it on exit.

    Any exception in the block marks the run as ERROR and is re-raised.
    """
    log = warehouse.start_run()
    columns = {
        "run_id": lit(log.run_id),
        "status": lit(PENDING),
        "start_time": timestamp_literal(utc_now()),
    }
    pending_run = warehouse.spark.range(1, numPartitions=1).withColumns(
        columns | _date_range_columns(dates)
    )
    warehouse.runs.append(pending_run)
    try:
        yield log
    except BaseException as error:
        if error in log.raised:
            raise
        with log.step(RUN_LEVEL_STEP):
            raise
    finally:
        if log.events().isEmpty():
            with log.step("nothing_to_do") as step:
                step.skip()
        finalise_runs(warehouse, log.events(), dates)


def finalise_runs(
    warehouse: Warehouse, events: DataFrame, dates: DateRanges = ALL_DATES
) -> None:
    """Upsert the outcome of every run in `events` into `runs`."""
    merge_dates = None
    if warehouse.runs.folders():
        event_dates = collect_distinct_dates(
            events.selectExpr("date(event_time) AS day"), "day"
        )
        merge_dates = DateRanges.of(event_dates).padded(1)
    outcomes = get_run_outcomes(events).withColumns(_date_range_columns(dates))
    warehouse.runs.merge(outcomes, keys=events.select("run_id"), days=merge_dates)


class DailyRunTracker:
    """Context manager that tracks the status of each processed date in `daily_runs`.

    A date is PENDING once opened, and its final status is derived from the stored data on exit. An
    exception marks all open dates as ERROR, and a killed application leaves them PENDING. Each
    run appends its own rows; `get_latest_attempts` returns the current state of each date.
    """

    def __init__(self, warehouse: Warehouse, log: RunLog) -> None:
        self._warehouse = warehouse
        self._log = log
        self._started: dict[date, datetime] = {}
        self._loads: DataFrame | None = None

    def __enter__(self) -> DailyRunTracker:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        is_finalised = not self._started
        try:
            if self._started and exc_type is None:
                self._grade()
                is_finalised = True
        finally:
            if not is_finalised:
                self._finalise(
                    self._rows(self._started).withColumn("status", lit(ERROR))
                )

    def open(self, dates: DateRanges) -> None:
        """Record new dates as PENDING. Call this before processing them."""
        if new_start_times := {
            day: utc_now() for day in dates if day not in self._started
        }:
            self._started |= new_start_times
            self._warehouse.daily_runs.append(
                self._rows(new_start_times).withColumn("status", lit(PENDING))
            )

    def check_sources(self) -> None:
        """Collect the loads for the open dates, and fail the step of any portal with no files."""
        warehouse = self._warehouse
        dates = DateRanges.of(self._started)
        loads = get_daily_loads(
            warehouse.received_files.read(dates), warehouse.audit.read(dates)
        )
        # Safe to collect: at most one row per portal and date.
        load_rows = loads.collect()
        self._loads = create_local_df(warehouse.spark, schemas.DAILY_LOADS, load_rows)
        for portal in PORTALS if self._started else ():
            with self._log.step(f"{SOURCE_PREFIX}{portal}") as step:
                if all(load.portal != portal for load in load_rows):
                    step.fail("no file was delivered")

    def _rows(self, start_times: dict[date, datetime]) -> DataFrame:
        schema = "run_date date, start_time timestamp_ntz"
        df = create_local_df(self._warehouse.spark, schema, start_times.items())
        return df.withColumn("run_id", lit(self._log.run_id))

    def _grade(self) -> None:
        if self._loads is None:
            self.check_sources()
        warehouse = self._warehouse
        dates = DateRanges.of(self._started)
        runs = self._rows(self._started)
        failures = warehouse.gate_failures.read(dates)
        steps = get_daily_step_statuses(runs.select("run_date"), self._loads, failures)
        offers_by_date = warehouse.offers.read(dates).groupBy(
            col("offer_date").alias("run_date")
        )
        offers_by_date = offers_by_date.agg(count("*").alias("offers"))
        outcomes = runs.join(get_daily_outcomes(steps), "run_date").join(
            offers_by_date, "run_date", "left"
        )
        run_concurrently(
            warehouse.spark,
            lambda: self._replace(warehouse.daily_run_steps, steps),
            lambda: self._finalise(outcomes.fillna(0, "offers")),
        )

    def _finalise(self, runs: DataFrame) -> None:
        finished_runs = runs.withColumn("end_time", timestamp_literal(utc_now()))
        self._replace(self._warehouse.daily_runs, finished_runs)

    def _replace(self, table: StoredTable, df: DataFrame) -> None:
        dates = DateRanges.of(self._started)
        run_id = lit(self._log.run_id)
        is_current_run = (col("run_id") == run_id) & dates.contain("run_date")
        table.replace_where(df.withColumn("run_id", run_id), is_current_run, dates)


def _date_range_columns(dates: DateRanges) -> dict[str, Column]:
    """Return literals for a run's first and last requested date. Open bounds are omitted (null)."""
    bounds = (
        {"first_date": dates.spans[0][0], "last_date": dates.spans[-1][1]}
        if dates.spans
        else {}
    )
    return {name: lit(day) for name, day in bounds.items() if date.min < day < date.max}

"""Run the quality gate and build the Gold fact tables from the dates that pass it."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from offerlake import schemas
from offerlake.days import ALL_DATES, DateRanges
from offerlake.frames import (
    collect_distinct_dates,
    create_local_df,
    run_concurrently,
    map_concurrently,
    union_all,
)
from offerlake.operators import facts
from offerlake.operators.checks import QualityCheck, count_failures, failure_rows
from offerlake.operators.dimensions import Dimensions
from offerlake.operators.runs import GATE_STEP
from offerlake.operators.silver import Silver
from offerlake.plans.dictionaries import extend_calendar
from offerlake.sources.run_log import RunLog
from offerlake.sources.warehouse import Warehouse, fact_grain

DAY_FACTS = {
    "day_offers": facts.day_offers,
    "day_offers_loc": facts.day_offers_loc,
    "day_technologies": facts.day_technologies,
    "day_benefits": facts.day_benefits,
    "day_salaries": facts.day_salaries,
}

# Maps each rollup to its source fact table.
ROLLUPS = {
    "month_offers": "day_offers",
    "month_offers_loc": "day_offers_loc",
    "month_salaries": "day_salaries",
    "year_offers": "month_offers",
    "year_offers_loc": "month_offers_loc",
    "year_salaries": "month_salaries",
}

# Facts with no downstream rollup. Publishing these also publishes every upstream fact.
FINAL_FACTS = tuple(
    name for name in (*DAY_FACTS, *ROLLUPS) if name not in ROLLUPS.values()
)


def run_quality_gate(
    warehouse: Warehouse,
    silver: Silver,
    days: DateRanges = ALL_DATES,
    checks: Sequence[QualityCheck] | None = None,
) -> dict[date, bool]:
    """Validate `days`, store the failing rows and counts, and return whether each date passed.

    `checks` defaults to the warehouse's configured checks.
    """
    silver, checks = silver.on(days), warehouse.checks() if checks is None else checks

    def record_failures() -> set[date]:
        warehouse.failure_rows.replace_days(failure_rows(silver, checks), days)
        # Safe to collect: at most one row per date and check.
        counts = count_failures(warehouse.failure_rows.read(days)).collect()
        counts_df = create_local_df(warehouse.spark, schemas.GATE_FAILURES, counts)
        warehouse.gate_failures.replace_days(counts_df, days)
        return {row.offer_date for row in counts}

    failed_dates, dates = run_concurrently(
        warehouse.spark,
        record_failures,
        lambda: collect_distinct_dates(silver.offers, "offer_date"),
    )
    return {day: day not in failed_dates for day in dates}


def run_quality_gate_step(
    warehouse: Warehouse,
    silver: Silver,
    days: DateRanges,
    log: RunLog,
    checks: Sequence[QualityCheck] | None = None,
) -> dict[date, bool]:
    """Call `run_quality_gate` as a logged step, marking the step failed if any date fails."""
    with log.step(GATE_STEP) as step:
        gate_results = run_quality_gate(warehouse, silver, days, checks)
        if failed_dates := [
            str(day) for day, passed in gate_results.items() if not passed
        ]:
            step.fail(f"withheld from Gold: {', '.join(failed_dates)}")
    return gate_results


def build_gold(
    warehouse: Warehouse,
    silver: Silver,
    dimensions: Dimensions,
    days: DateRanges = ALL_DATES,
    checks: Sequence[QualityCheck] | None = None,
    log: RunLog | None = None,
) -> dict[date, bool]:
    """Rebuild all facts for `days` and their months and years, and return the gate results.

    A date that fails the quality gate is excluded from Gold, and removed if already published.
    """
    log = log or warehouse.start_run()
    gate_results = run_quality_gate_step(warehouse, silver, days, log, checks)
    valid_silver = silver.on(
        DateRanges.of(day for day, passed in gate_results.items() if passed)
    )

    def update_calendar() -> None:
        with log.step("extend_calendar"):
            extend_calendar(
                warehouse,
                DateRanges.of(gate_results).as_rows(warehouse.spark, "offer_date"),
            )

    publish = partial(
        publish_facts, warehouse, valid_silver, dimensions, days, FINAL_FACTS, log
    )
    run_concurrently(warehouse.spark, update_calendar, publish)
    return gate_results


def publish_changed_dates(
    warehouse: Warehouse, silver: Silver, dimensions: Dimensions, log: RunLog
) -> dict[date, bool]:
    """Run `build_gold` for the dates marked as having stale facts, then clear those markers."""
    changes = {
        change for change in warehouse.changed_dates.changes() if change.portal is None
    }
    if not changes:
        return {}
    days = DateRanges.of(change.offer_date for change in changes)
    gate_results = build_gold(warehouse, silver, dimensions, days, log=log)
    warehouse.changed_dates.clear(changes)
    return gate_results


def publish_facts(
    warehouse: Warehouse,
    silver: Silver,
    dimensions: Dimensions,
    days: DateRanges = ALL_DATES,
    names: Collection[str] = FINAL_FACTS,
    log: RunLog | None = None,
) -> None:
    """Overwrite `days` in the named facts and their upstream facts.

    The quality gate is not applied. Only the given days are read from Silver; months are rolled up
    from the stored daily facts, and years from the stored monthly facts.
    """
    log = log or warehouse.start_run()
    silver = silver.on(days)

    def publish(name: str) -> None:
        source = ROLLUPS.get(name)
        grain = fact_grain(name)
        periods = days.widened(grain)
        if source:
            publish(source)
        with log.step(name):
            if source:
                fact_df = facts.roll_up(warehouse.facts[source].read(periods), grain)
            else:
                fact_df = DAY_FACTS[name](silver, dimensions)
            warehouse.facts[name].replace_days(fact_df, periods)

    upstream = {source for name in names for source in _get_upstream_facts(name)}
    map_concurrently(
        warehouse.spark, publish, [name for name in names if name not in upstream]
    )


def restate_late_days(
    warehouse: Warehouse, silver: Silver, dimensions: Dimensions, names: Collection[str]
) -> DateRanges:
    """Republish only the dates with late-arriving offers, and return those dates."""
    late_days = DateRanges.of(
        collect_distinct_dates(silver.where(facts.IS_LATE).offers, "offer_date")
    )
    publish_facts(warehouse, silver, dimensions, late_days, names)
    return late_days


def get_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return control totals for every stored fact and period."""
    totals = {
        name: facts.compute_control_totals(table.read(), fact_grain(name))
        for name, table in warehouse.facts.items()
    }
    return union_all(
        df.selectExpr(f"'{name}' AS fact_name", "*") for name, df in totals.items()
    )


def _get_upstream_facts(fact: str) -> list[str]:
    """Return the finer-grained facts that `fact` is rolled up from, directly or transitively."""
    return (
        [ROLLUPS[fact], *_get_upstream_facts(ROLLUPS[fact])] if fact in ROLLUPS else []
    )

"""Daily pipeline that takes delivered files through Bronze, Silver and the quality gate to Gold.

Runs are incremental: only dates queued in `changed_dates` are rebuilt.
"""

from __future__ import annotations

from contextlib import nullcontext, suppress
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from offerlake.days import ALL_DATES, DateRanges
from offerlake.frames import collect_distinct_dates, run_concurrently, union_all
from offerlake.functions.times import date_id, utc_now
from offerlake.operators.dimensions import Dimensions
from offerlake.operators.landing import Landing, deliveries
from offerlake.plans.gold import build_gold, run_quality_gate_step
from offerlake.plans.load import PortalLoadError, load_files
from offerlake.plans.runs import DailyRunTracker
from offerlake.plans.silver import mark_processed, rebuild_changes
from offerlake.portals import PORTALS
from offerlake.sources.run_log import RunLog
from offerlake.sources.warehouse import Warehouse

# Maps each summary total to its daily fact table and the column to sum.
FACT_TOTALS = {
    "offer_total": ("day_offers", "total_offers"),
    "location_total": ("day_offers_loc", "total_offers"),
    "technology_total": ("day_technologies", "total_offers"),
    "benefit_total": ("day_benefits", "total_offers"),
    "salary_total": ("day_salaries", "offer_count"),
}


def daily_refresh(
    warehouse: Warehouse,
    landing: Landing,
    dimensions: Dimensions,
    days: DateRanges = ALL_DATES,
    log: RunLog | None = None,
    *,
    publish: bool = True,
    strict: bool = False,
) -> dict[date, bool]:
    """Load the given days' files, rebuild changed dates and return the quality gate results.

    Every date in `days` gets a status in `daily_runs`, even without files. Open-ended ranges are
    bounded by the first or last landing file. A backfill uses no more Spark jobs than a single day.

    Unless `strict` is set, a failed portal load is logged and left for the next run while the other
    portals continue. If `publish` is false, the run stops after the gate and its dates stay queued.
    """
    log = log or warehouse.start_run()
    with DailyRunTracker(warehouse, log) as tracker:
        tracker.open(
            days.closed_by(
                collect_distinct_dates(deliveries(landing.files), "file_date")
            )
        )
        with nullcontext() if strict else suppress(PortalLoadError):
            load_files(warehouse, landing, days, log=log)
        return _rebuild_changed_dates(warehouse, dimensions, tracker, log, publish)


def refresh_changed_dates(
    warehouse: Warehouse, dimensions: Dimensions, log: RunLog | None = None
) -> dict[date, bool]:
    """Propagate pending Bronze changes to Gold, recording a run status for each date.

    Includes dates left by an interrupted job. If none are pending, no offers are read or written.
    """
    log = log or warehouse.start_run()
    with DailyRunTracker(warehouse, log) as tracker:
        return _rebuild_changed_dates(warehouse, dimensions, tracker, log, publish=True)


def get_refresh_summary(
    warehouse: Warehouse, days: DateRanges = ALL_DATES
) -> DataFrame:
    """Return the offer count, quality gate result and fact totals for each stored Silver date."""
    fact_counts = union_all(
        warehouse.facts[fact]
        .read(days)
        .selectExpr("d_date_id", f"'{total}' AS total", f"{count_col} AS n")
        for total, (fact, count_col) in FACT_TOTALS.items()
    )
    totals = fact_counts.groupBy("d_date_id").agg(
        *(
            expr(f"sum(n) FILTER (WHERE total = '{total}') AS {total}")
            for total in FACT_TOTALS
        )
    )
    blocked_dates = warehouse.gate_failures.read(days).selectExpr(
        "offer_date", "false AS gate_passed"
    )
    return (
        warehouse.offers.read(days)
        .groupBy("offer_date")
        .agg(count("*").alias("offers"))
        .withColumn("d_date_id", date_id("offer_date"))
        .join(blocked_dates.distinct(), "offer_date", "left")
        .join(totals, "d_date_id", "left")
        .select("offer_date", "offers", "gate_passed", *FACT_TOTALS)
        .fillna({"gate_passed": True, **dict.fromkeys(FACT_TOTALS, 0)})
    )


def _rebuild_changed_dates(
    warehouse: Warehouse,
    dimensions: Dimensions,
    tracker: DailyRunTracker,
    log: RunLog,
    publish: bool,
) -> dict[date, bool]:
    """Rebuild queued dates. A portal's changes stay queued until it is in the portal dimension."""
    known_portals = {None, *dimensions.known("portal", PORTALS)}
    changes = {
        change
        for change in warehouse.changed_dates.changes()
        if change.portal in known_portals
    }
    days = DateRanges.of(change.offer_date for change in changes)
    tracker.open(days)
    bronze_changes = [change for change in changes if change.portal]
    loaded_days = DateRanges.of(change.offer_date for change in bronze_changes)
    now = utc_now()

    def rebuild_silver() -> None:
        with log.step("silver_offers"):
            rebuild_changes(warehouse, bronze_changes, now)

    def mark_offers_processed() -> None:
        with log.step("mark_processed"):
            mark_processed(warehouse, warehouse.offers.read(loaded_days), now)

    def validate_and_publish() -> dict[date, bool]:
        if publish:
            return build_gold(
                warehouse, warehouse.silver(days), dimensions, days, log=log
            )
        return run_quality_gate_step(warehouse, warehouse.silver(days), days, log)

    run_concurrently(
        warehouse.spark,
        tracker.check_sources,
        *([rebuild_silver] if bronze_changes else []),
    )
    if not changes:
        return {}
    gate_results, *_ = run_concurrently(
        warehouse.spark,
        validate_and_publish,
        *([mark_offers_processed] if bronze_changes else []),
    )
    if publish:
        warehouse.changed_dates.clear(changes)
    return gate_results

"""Quarantine offers that block a date at the quality gate, and restore them once they pass.

The quarantine is tracked by offer key, and every Silver rebuild excludes quarantined offers.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from offerlake import schemas
from offerlake.days import ALL_DATES, DateRanges
from offerlake.frames import collect_distinct_dates, create_local_df, map_concurrently
from offerlake.functions.times import date_id
from offerlake.operators.checks import failure_rows, widened
from offerlake.operators.dimensions import Dimensions
from offerlake.operators.silver import Silver
from offerlake.plans.gold import build_gold, publish_changed_dates
from offerlake.plans.silver import remove_from_quarantine
from offerlake.sources.changed_dates import Change
from offerlake.sources.run_log import RunLog
from offerlake.sources.scratch import materialize
from offerlake.sources.stored_silver import StoredSilver
from offerlake.sources.warehouse import Warehouse


def release_blocked_dates(
    warehouse: Warehouse,
    dimensions: Dimensions,
    days: DateRanges = ALL_DATES,
    silver: StoredSilver | None = None,
    quarantine: StoredSilver | None = None,
    log: RunLog | None = None,
) -> dict[date, bool]:
    """Quarantine the failing offers of blocked dates, then revalidate and publish the rest.

    Returns the new quality gate results. `silver` and `quarantine` default to the warehouse's
    tables. Each date is recorded in `date_releases` before any change, so the next call completes
    an interrupted release. Writes nothing if there are no dates to release.
    """
    unfinished_dates = (
        warehouse.releases.read(days).where("NOT is_finished").select("offer_date")
    )
    failed_dates = warehouse.gate_failures.read(days).select("offer_date")
    blocked_dates = DateRanges.of(
        collect_distinct_dates(failed_dates.union(unfinished_dates), "offer_date")
    )
    if not blocked_dates.spans:
        return {}

    def write_release_status(is_finished: bool) -> None:
        dates = blocked_dates.as_rows(warehouse.spark, "offer_date")
        dates = dates.withColumn("is_finished", lit(is_finished))
        warehouse.releases.replace_days(dates, blocked_dates)

    silver = silver or StoredSilver(warehouse.offers)
    log = log or warehouse.start_run()
    with log.step("quarantine_offers"):
        write_release_status(is_finished=False)
        quarantine = quarantine or StoredSilver(warehouse.quarantined_offers)
        _quarantine_failing_offers(warehouse, silver, quarantine, blocked_dates)
    gate_results = build_gold(
        warehouse, silver.read(blocked_dates), dimensions, blocked_dates, log=log
    )
    write_release_status(is_finished=True)
    return gate_results


def restore_offers(
    warehouse: Warehouse,
    dimensions: Dimensions,
    accepted_values: Iterable[tuple[str, str, str]] = (),
    days: DateRanges = ALL_DATES,
    log: RunLog | None = None,
) -> dict[date, bool]:
    """Persist new accepted values and restore the given days' quarantined offers that now pass.

    `accepted_values` holds (table, column, value) tuples, such as ("salaries", "currency", "EUR").
    Offers are restored unchanged. Their dates, and all dates that are still blocked, are revalidated
    and republished. Returns the quality gate results for those dates.

    Offers are written to Silver before removal from quarantine, so an interrupted call can be retried.
    """
    log = log or warehouse.start_run()
    accepted_values = set(accepted_values)
    with log.step("restore_offers"):
        checks = widened(warehouse.checks(), accepted_values)
        if new_values := accepted_values - set(
            map(tuple, warehouse.accepted_values.read().collect())
        ):
            blocked_dates = collect_distinct_dates(
                warehouse.gate_failures.read(), "offer_date"
            )
            warehouse.changed_dates.note(map(Change, blocked_dates))
            new_values_df = create_local_df(
                warehouse.spark, schemas.ACCEPTED_VALUES, new_values
            )
            warehouse.accepted_values.append(new_values_df)

        quarantined = warehouse.quarantined_offers.read(days)
        valid_offers = materialize(
            quarantined.join(
                failure_rows(Silver(quarantined), checks), "offer_id", "anti"
            )
        )
        if dates := collect_distinct_dates(valid_offers, "offer_date"):
            warehouse.changed_dates.note(map(Change, dates))
            warehouse.offers.merge(
                valid_offers, valid_offers.select("offer_id"), DateRanges.of(dates)
            )
            remove_from_quarantine(warehouse, valid_offers, DateRanges.of(dates))
    return publish_changed_dates(warehouse, warehouse.silver(), dimensions, log)


def count_releases_per_period(warehouse: Warehouse) -> DataFrame:
    """Count released dates and quarantined offers per day, month and year (`period_id`)."""
    offers = warehouse.quarantined_failures.read().groupBy("offer_date")
    offers = offers.agg(count_distinct("offer_id").alias("offers"))
    return (
        warehouse.releases.read()
        .join(offers, "offer_date", "left")
        .withColumn("day", date_id("offer_date"))
        .withColumn(
            "period_id", expr("explode(array(day, int(day div 100), year(offer_date)))")
        )
        .groupBy("period_id")
        .agg(
            count("*").alias("released_dates"),
            F.sum("offers").alias("quarantined_offers"),
        )
    )


def _quarantine_failing_offers(
    warehouse: Warehouse,
    silver: StoredSilver,
    quarantine: StoredSilver,
    days: DateRanges,
) -> None:
    """Move failing offers and their child rows to quarantine. Each step is safe to retry."""
    failures = materialize(failure_rows(silver.read(days), warehouse.checks()))
    failed_ids = failures.select("offer_id")
    string_ids = failures.selectExpr("string(offer_id) AS offer_id")
    warehouse.quarantined_failures.merge(failures, keys=string_ids, days=days)

    def copy_to_quarantine(table_name: str) -> None:
        table = silver.tables[table_name]
        partitions = (
            table.folders(days)
            if table is silver.offers
            else table.folders_for(failed_ids)
        )
        rows = table.read_folders(partitions).join(failed_ids, "offer_id", "left_semi")
        quarantine.tables[table_name].merge(rows, keys=failed_ids)

    map_concurrently(warehouse.spark, copy_to_quarantine, silver.tables)
    silver.offers.remove(failed_ids, days)
    # Includes offers whose child rows were orphaned by an interrupted release.
    moved_offers = quarantine.offers.read(days).join(
        silver.offers.read(days), "offer_id", "left_anti"
    )
    child_tables = silver.child_tables.values()
    map_concurrently(
        warehouse.spark,
        lambda table: table.remove(moved_offers.select("offer_id")),
        child_tables,
    )

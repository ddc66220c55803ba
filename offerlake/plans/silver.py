"""Build the Silver layer from accepted loads."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from offerlake.days import ALL_DATES, DateRanges
from offerlake.frames import collect_distinct_dates
from offerlake.functions.times import utc_now
from offerlake.operators.audit import (
    SUCCESS_EMPTY,
    SUPERSEDED,
    get_accepted_loads,
    build_processed_updates,
    get_native_loads,
)
from offerlake.operators.normalise import (
    LINEAGE_COLUMNS,
    get_accepted_rows,
    extract_attribute_rows,
    build_nested_offers,
)
from offerlake.portals import PORTALS, RawTables, union_portals
from offerlake.sources.changed_dates import Change
from offerlake.sources.run_log import RunLog
from offerlake.sources.scratch import materialize
from offerlake.sources.warehouse import Warehouse

SLICE_KEY = ("offer_date", "bronze_file_id")


def build_silver(
    warehouse: Warehouse,
    dates: DateRanges = ALL_DATES,
    portals: Collection[str] = tuple(PORTALS),
    now: datetime | None = None,
    log: RunLog | None = None,
) -> None:
    """Normalise accepted loads for the given dates and portals, and mark their files processed."""
    now = now or utc_now()
    log = log or warehouse.start_run()
    with log.step("silver_offers"):
        rebuild_slices(warehouse, dates, portals, now)
    with log.step("mark_processed"):
        mark_processed(warehouse, warehouse.offers.read(dates), now)


def rebuild_slices(
    warehouse: Warehouse, dates: DateRanges, portals: Collection[str], now: datetime
) -> None:
    """Replace the offers of each accepted load for the given dates and portals in a single merge.

    Attributes are replaced with their offer, and offers of empty or superseded loads are deleted.
    Quarantined offers are excluded, and are removed from quarantine once their raw row is gone.
    """
    _rebuild_loads(warehouse, dates, col("portal").isin(*portals), now)


def rebuild_changes(
    warehouse: Warehouse, changes: Collection[Change], now: datetime
) -> None:
    """Like `rebuild_slices`, but rebuild only the changed dates of each portal."""
    is_changed = lit(False)
    for portal in sorted({change.portal for change in changes}):
        portal_dates = DateRanges.of(
            change.offer_date for change in changes if change.portal == portal
        )
        is_changed |= (col("portal") == portal) & portal_dates.contain("file_date")
    _rebuild_loads(
        warehouse,
        DateRanges.of(change.offer_date for change in changes),
        is_changed,
        now,
    )


def _rebuild_loads(
    warehouse: Warehouse, dates: DateRanges, load_filter: Column, now: datetime
) -> None:
    audit = warehouse.audit.read(dates).where(load_filter)
    if raw_tables := read_bronze_rows(warehouse, audit):
        offers = build_nested_offers(
            get_accepted_rows(raw_tables, get_accepted_loads(audit)), now
        )
        loads_to_clear = get_accepted_loads(
            get_native_loads(audit), (SUCCESS_EMPTY, SUPERSEDED)
        )
        slice_keys = get_accepted_loads(audit).union(loads_to_clear).select(*SLICE_KEY)
        if warehouse.quarantined_offers.folders(dates):
            quarantined = materialize(
                warehouse.quarantined_offers.read(dates).select("offer_id", *SLICE_KEY)
            )
            orphaned = quarantined.join(slice_keys, list(SLICE_KEY), "left_semi").join(
                offers, "offer_id", "left_anti"
            )
            remove_from_quarantine(warehouse, orphaned, dates)
            offers = offers.join(quarantined, "offer_id", "left_anti")
        warehouse.offers.merge(offers, keys=slice_keys, days=dates)


def remove_from_quarantine(
    warehouse: Warehouse, offers: DataFrame, dates: DateRanges
) -> None:
    """Delete offers and their test failures from the quarantine tables for the given dates."""
    keys = materialize(offers.select("offer_id"))
    if not keys.isEmpty():
        warehouse.quarantined_failures.remove(keys, dates)
        warehouse.quarantined_offers.remove(keys, dates)


def read_bronze_rows(warehouse: Warehouse, audit: DataFrame) -> RawTables:
    """Read the Bronze rows of the loads in `audit`, omitting portals that have none.

    A portal has only one or two loads a day, so their ids are pushed down to skip all other files.
    Date pruning requires all loads to be native, as the storage date of other loads is unknown.
    """
    load_date_expr = "IF(delivery_digest IS NULL, NULL, date(loaded_at)) AS day"
    loads = audit.selectExpr("portal", "file_id", load_date_expr).collect()
    file_ids = defaultdict(list)
    for load in loads:
        file_ids[load.portal].append(f"{load.file_id}L")
    load_dates = {load.day for load in loads}
    raw_tables = warehouse.raw(
        file_ids, None if None in load_dates else DateRanges.of(load_dates)
    )
    return {
        portal: df.where(f"source_file_id IN ({', '.join(file_ids[portal])})")
        for portal, df in raw_tables.items()
    }


def mark_processed(warehouse: Warehouse, offers: DataFrame, now: datetime) -> DataFrame:
    """Mark the Silver offers' source files as processed and return the updated audit rows."""
    updates = materialize(build_processed_updates(warehouse.audit.read(), offers, now))
    warehouse.audit.merge(updates, keys=updates.select("file_id"))
    return updates


def export_salaries(
    warehouse: Warehouse, raw_tables: RawTables, audit: DataFrame
) -> None:
    """Merge the salary ranges of accepted raw rows into the flat salary table.

    Existing rows for each offer are replaced, even if the offer no longer lists a salary.
    """
    accepted_tables = get_accepted_rows(raw_tables, get_accepted_loads(audit))
    warehouse.salaries.merge(
        extract_attribute_rows(accepted_tables, "salaries", keep=LINEAGE_COLUMNS),
        keys=union_portals(accepted_tables, lambda _: ["bronze_file_id", "raw_id"]),
        days=(
            DateRanges.of(collect_distinct_dates(audit, "file_date"))
            if warehouse.salaries.folders()
            else None
        ),
    )


def replace_technologies(
    warehouse: Warehouse, offers: DataFrame, raw_tables: RawTables
) -> None:
    """Sync the flat technology table with `offers` and newly read raw rows.

    For each offer in `raw_tables`, replace its technologies with those listed across all its
    duplicates. Delete rows of offers that no longer exist, and leave all other rows unchanged.
    """
    join_keys = ["portal", "source_file_id", "offer_id"]
    raw_keys = union_portals(raw_tables, lambda _: join_keys[1:]).distinct()
    matched_offers = materialize(
        offers.selectExpr(
            "offer_id AS silver_id",
            "portal",
            "bronze_file_id AS source_file_id",
            "source_offer_id AS offer_id",
        ).join(materialize(raw_keys), join_keys, "left_semi")
    )
    technologies = materialize(
        extract_attribute_rows(
            raw_tables, "technologies", keep=join_keys[1:]
        ).distinct()
    )
    # Use negative ids to avoid collisions with sequence-generated ids.
    mention_id_expr = "~shiftrightunsigned(xxhash64(silver_id, technology_name, requirement_type_id), 1)"
    mentions = matched_offers.join(technologies, join_keys).selectExpr(
        f"{mention_id_expr} AS mention_id",
        "silver_id AS offer_id",
        "technology_name",
        "requirement_type_id",
        "source_file_id AS extracted_from_file_id",
    )
    existing_ids = warehouse.technologies.read().select("offer_id").distinct()
    deleted_ids = existing_ids.join(offers, "offer_id", "left_anti")
    warehouse.technologies.merge(
        mentions, keys=deleted_ids.union(matched_offers.select("silver_id"))
    )

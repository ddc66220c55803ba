"""Restate historical facts after changes to the manually maintained dimensions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from offerlake.frames import union_all
from offerlake.operators.dimensions import Dimensions
from offerlake.operators.facts import diff_by_period
from offerlake.operators.member_edits import get_affected_dates, upsert_members
from offerlake.operators.silver import Silver
from offerlake.plans.gold import publish_changed_dates
from offerlake.sources.changed_dates import Change
from offerlake.sources.run_log import RunLog
from offerlake.sources.scratch import materialize
from offerlake.sources.warehouse import Warehouse, fact_grain


def edit_members(
    warehouse: Warehouse,
    member_updates: DataFrame,
    silver: Silver | None = None,
    log: RunLog | None = None,
) -> dict[date, bool]:
    """Upsert members by name, including their patterns, aliases and priorities, and restate Gold.

    Republishes only the dates with affected offers, along with their months and years, and returns
    the quality gate results for those dates. `silver` defaults to the warehouse's Silver layer.

    Dates are queued before the members are updated, so a retry or any refresh completes an
    interrupted call. Reapplying an update that is already stored writes nothing.
    """
    silver = silver or warehouse.silver()
    log = log or warehouse.start_run()
    with log.step("edit_members") as step:
        existing_members = warehouse.members.read()
        merged_members = materialize(upsert_members(existing_members, member_updates))
        if merged_members.exceptAll(existing_members).isEmpty():
            step.skip()
        else:
            affected_dates = get_affected_dates(
                silver, Dimensions(existing_members), Dimensions(merged_members)
            )
            warehouse.changed_dates.note(map(Change, affected_dates))
            warehouse.members.overwrite(merged_members)
    return publish_changed_dates(warehouse, silver, warehouse.dimensions(), log)


def snapshot_facts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return a snapshot of each fact table by name. Later writes do not affect the snapshots."""
    return {name: table.read() for name, table in warehouse.facts.items()}


def diff_fact_snapshots(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare two `snapshot_facts` results using `diff_by_period`, tagging rows with `fact_name`."""
    return union_all(
        diff_by_period(before[name], fact, fact_grain(name)).selectExpr(
            f"'{name}' fact_name", "*"
        )
        for name, fact in after.items()
    )

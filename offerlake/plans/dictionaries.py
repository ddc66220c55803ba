"""Append-only updates to the dimension tables. Existing rows are never rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offerlake.operators.dictionaries import calendar, build_new_members
from offerlake.sources.warehouse import Warehouse


def extend_calendar(warehouse: Warehouse, offers: DataFrame) -> None:
    """Append missing calendar dates for the offers' years and the following year."""
    missing_dates = calendar(offers).join(
        warehouse.calendar.read(), "d_date_id", "left_anti"
    )
    if not (warehouse.calendar.folders() and missing_dates.isEmpty()):
        warehouse.calendar.append(missing_dates)


def seed_members(warehouse: Warehouse, candidates: DataFrame) -> None:
    """Insert a member for each candidate `dim_name` and `member_name` that does not exist yet."""
    warehouse.members.append(build_new_members(warehouse.members.read(), candidates))

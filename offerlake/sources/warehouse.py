"""Warehouse table definitions and storage locations."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from offerlake import schemas
from offerlake.days import DateRanges, Grain
from offerlake.operators.checks import GATE_CHECKS, QualityCheck, widened
from offerlake.operators.dimensions import Dimensions
from offerlake.operators.silver import Silver
from offerlake.portals import PORTALS, RawTables
from offerlake.session import enable_skew_join_optimisation
from offerlake.sources.changed_dates import ChangedDates
from offerlake.sources.ranged_table import ROWS_PER_PARTITION, RangePartitionedTable
from offerlake.sources.run_log import RunLog, read_run_events
from offerlake.sources.scratch import scratch_path
from offerlake.sources.stored_table import StoredTable

Table = TypeVar("Table", bound=StoredTable)

# Maps each fact grain to (SQL expression for the period start date, partition grain).
_FACT_LAYOUTS: dict[Grain, tuple[str, Grain]] = {
    "day": (
        "make_date(d_date_id div 10000, d_date_id div 100 % 100, d_date_id % 100)",
        "month",
    ),
    "month": ("make_date(year, month, 1)", "month"),
    "year": ("make_date(year, 1, 1)", "year"),
}


class Warehouse:
    """All stored tables under one root path, which may initially be empty.

    `earlier_raw` holds legacy raw tables that predate this warehouse. They are read as part of
    Bronze but are never moved or modified.

    Every run writes to new folders, so a daily run never rewrites earlier days. `grain` sets
    how a multi-day run partitions Bronze and Silver, and therefore how much is rewritten when
    one of those days is reprocessed. `part_rows` does the same for range-partitioned tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        legacy_raw: RawTables | None = None,
        grain: Grain = "month",
        part_rows: int = ROWS_PER_PARTITION,
    ) -> None:
        enable_skew_join_optimisation(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.earlier_raw = legacy_raw or {}
        self.tables: dict[tuple[str, str], StoredTable] = {}
        self.run_events_path = f"{self.root}/operations/run_events"

        declare = self._declare
        self.bronze = {
            name: declare(
                "Bronze",
                f"raw_offers_{name}",
                portal.raw_schema,
                "date(loaded_at)",
                grain,
            )
            for name, portal in PORTALS.items()
        }
        self.audit = declare(
            "Bronze", "audit_file_log", schemas.STORED_AUDIT, "file_date", "year"
        )
        self.received_files = declare(
            "Bronze", "received_files", schemas.RECEIVED_FILES, "file_date", "year"
        )
        self.received_records = declare(
            "Bronze", "received_records", schemas.RECEIVED_RECORDS, "file_date", grain
        )
        self.quarantine = declare(
            "Bronze", "quarantined_files", schemas.QUARANTINED_FILES
        )
        self.offers = declare(
            "Silver", "offers", schemas.NESTED_OFFERS, "offer_date", grain
        )
        self.salaries = declare(
            "Silver", "salaries", schemas.SALARY_TABLE, "offer_date", grain
        )
        declare_ranged = partial(
            declare, kind=partial(RangePartitionedTable, part_rows=part_rows)
        )
        self.technologies = declare_ranged(
            "Silver", "technologies", schemas.TECHNOLOGY_TABLE, "offer_id"
        )
        self.quarantined_offers = declare(
            "Silver", "quarantined_offers", schemas.NESTED_OFFERS, "offer_date"
        )
        self.members = declare("Gold", "dim_members", schemas.DIM_MEMBERS)
        self.calendar = declare("Gold", "d_date", schemas.CALENDAR)
        self.facts = {
            name: declare("Gold", name, schema, *_FACT_LAYOUTS[fact_grain(name)])
            for name, schema in schemas.FACTS.items()
        }
        self.dashboard = declare("Gold", "market_dashboard", schemas.MARKET_DASHBOARD)

        self.changed_dates = declare("Operations", "changed_dates", kind=ChangedDates)
        declare_ops = partial(declare, "Operations", grain="year")
        self.accepted_values = declare_ops("accepted_values", schemas.ACCEPTED_VALUES)
        self.gate_failures = declare_ops(
            "gate_failures", schemas.GATE_FAILURES, "offer_date"
        )
        self.failure_rows, self.quarantined_failures = (
            declare_ops(name, schemas.FAILURE_ROWS, "offer_date", grain="month")
            for name in ("gate_failure_rows", "quarantined_failures")
        )
        self.releases = declare_ops(
            "date_releases", schemas.DATE_RELEASES, "offer_date"
        )
        self.warning_extracts = declare_ops(
            "warning_extracts", schemas.WARNING_EXTRACTS
        )
        self.runs = declare_ops("runs", schemas.RUNS, "date(start_time)")
        self.daily_runs = declare_ops("daily_runs", schemas.DAILY_RUNS, "run_date")
        self.daily_run_steps = declare_ops(
            "daily_run_steps", schemas.DAILY_RUN_STEPS, "run_date"
        )

    @classmethod
    def temporary(
        cls, spark: SparkSession, legacy_raw: RawTables | None = None
    ) -> Warehouse:
        """Create an empty warehouse that lasts for the current scratch scope or application."""
        return cls(spark, scratch_path(spark, "warehouse"), legacy_raw)

    def raw(
        self, portals: Iterable[str] = PORTALS, load_days: DateRanges | None = None
    ) -> RawTables:
        """Read each portal's Bronze rows, excluding incomplete loads that have no audit record.

        `load_days` prunes the warehouse's own tables; legacy tables are not filtered.
        """
        audited_df = self.audit.read().selectExpr("file_id AS source_file_id")

        def read_portal(portal: str) -> DataFrame:
            table = self.bronze[portal]
            legacy_df = self.earlier_raw.get(portal)
            if legacy_df is not None and not table.folders(load_days):
                return legacy_df
            bronze_df = table.read(load_days).join(
                audited_df, "source_file_id", "left_semi"
            )
            return bronze_df if legacy_df is None else legacy_df.unionByName(bronze_df)

        return {portal: read_portal(portal) for portal in portals}

    def dimensions(self) -> Dimensions:
        """Read the stored dimension members."""
        return Dimensions(self.members.read())

    def checks(self) -> tuple[QualityCheck, ...]:
        """Return the quality gate checks, extended with this warehouse's accepted values."""
        has_extra_values = self.accepted_values.folders()
        return widened(
            GATE_CHECKS,
            self.accepted_values.read().collect() if has_extra_values else [],
        )

    def silver(self, days: DateRanges | None = None) -> Silver:
        """Read the Silver offers with all their attributes."""
        return Silver(self.offers.read(days))

    def start_run(self) -> RunLog:
        """Create the event log for a new run."""
        return RunLog(self.spark, self.run_events_path)

    def run_events(self) -> DataFrame:
        """Read the events of all runs."""
        return read_run_events(self.spark, self.run_events_path)

    def _declare(
        self,
        layer: str,
        name: str,
        *table_args: str,
        kind: Callable[..., Table] = StoredTable,
        **options: str,
    ) -> Table:
        table = kind(
            self.spark, f"{self.root}/{layer.lower()}/{name}", *table_args, **options
        )
        self.tables[layer, name] = table
        return table


def fact_grain(name: str) -> Grain:
    """Return a fact table's grain (day, month or year) from its name prefix."""
    return name.partition("_")[0]

"""The Silver layer as writable stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from offerlake import schemas
from offerlake.days import DateRanges
from offerlake.frames import map_concurrently
from offerlake.operators.silver import Silver
from offerlake.sources.ranged_table import RangePartitionedTable
from offerlake.sources.stored_table import DailyTable, StoredTable


@dataclass(frozen=True)
class StoredSilver:
    """The offers table, plus child tables for attributes not stored as array columns."""

    offers: StoredTable
    child_tables: Mapping[str, StoredTable] = field(default_factory=dict)

    @classmethod
    def flat(cls, spark: SparkSession, root: str) -> StoredSilver:
        """Define the Silver tables under `root`, with technologies and salaries as child tables.

        Offers are partitioned by day, as a few scattered days could rewrite every monthly partition.
        """
        child_schemas = {
            "technologies": schemas.SILVER_TECHNOLOGIES,
            "salaries": schemas.SILVER_SALARIES,
        }
        child_tables = {
            name: RangePartitionedTable(spark, f"{root}/{name}", schema, "offer_id")
            for name, schema in child_schemas.items()
        }
        offers = DailyTable(
            spark, f"{root}/offers", schemas.SILVER_OFFERS, "offer_date"
        )
        return cls(offers, child_tables)

    @property
    def tables(self) -> dict[str, StoredTable]:
        """All tables, keyed by name."""
        return {"offers": self.offers, **self.child_tables}

    def read(self, days: DateRanges | None = None) -> Silver:
        """Read offers and their attributes, optionally filtered to `days`.

        When filtering, child tables are pruned to the partitions that may contain those offers.
        """
        offers_df = self.offers.read(days)

        def read_child_table(table: StoredTable) -> DataFrame:
            return (
                table.read()
                if days is None
                else table.read_folders(table.folders_for(offers_df))
            )

        child_dfs = map_concurrently(
            offers_df.sparkSession, read_child_table, self.child_tables.values()
        )
        return Silver(offers_df, dict(zip(self.child_tables, child_dfs)))

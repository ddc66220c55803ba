"""A folder of input tables, each stored as NAME.parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from offerlake import schemas
from offerlake.operators.dimensions import Dimensions
from offerlake.operators.landing import Landing
from offerlake.operators.silver import Silver
from offerlake.portals import PORTALS, RawTables
from offerlake.session import enable_skew_join_optimisation
from offerlake.sources.folder import BATCH_BYTES, stream_options

TABLE_SCHEMAS = {
    "landing_files": schemas.LANDING_FILES,
    "landing_records": schemas.LANDING_RECORDS,
    "audit_file_log": schemas.AUDIT_FILE_LOG,
    **{f"raw_offers_{name}": portal.raw_schema for name, portal in PORTALS.items()},
    "silver_offers": schemas.SILVER_OFFERS,
    "silver_technologies": schemas.SILVER_TECHNOLOGIES,
    "silver_salaries": schemas.SILVER_SALARIES,
    "dim_members": schemas.DIM_MEMBERS,
    "run_events": schemas.RUN_EVENTS,
}


@dataclass(frozen=True)
class Dataset:
    """Read-only tables with explicit schemas. A table may be one file or a folder of files."""

    spark: SparkSession
    path: str
    batch_bytes: int = BATCH_BYTES

    def __post_init__(self) -> None:
        enable_skew_join_optimisation(self.spark)

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream that picks up newly added files."""
        # A file stream requires a folder or a glob, and the glob {x} also matches a single file x.
        pattern = f"{self.path}/{{{name}.parquet}}"
        reader = self.spark.readStream.options(**stream_options(self.batch_bytes))
        return reader.schema(TABLE_SCHEMAS[name]).parquet(pattern)

    def landing(self) -> Landing:
        """Read the landing files and their records."""
        return Landing(self.table("landing_files"), self.table("landing_records"))

    def raw(self, *portals: str) -> RawTables:
        """Read the raw tables for the given portals, or for all portals by default."""
        return {name: self.table(f"raw_offers_{name}") for name in portals or PORTALS}

    def silver(self, *child_tables: str) -> Silver:
        """Read the Silver offers with the given child tables: technologies, salaries or both."""
        child_dfs = {name: self.table(f"silver_{name}") for name in child_tables}
        return Silver(self.table("silver_offers"), child_dfs)

    def dimensions(self) -> Dimensions:
        """Read the manually maintained dimensions."""
        return Dimensions(self.table("dim_members"))

"""Queries that normalise raw rows and keep Silver up to date."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offerlake.days import DateRanges
from offerlake.functions.labels import REQUIRED
from offerlake.functions.times import utc_now
from offerlake.operators import normalise
from offerlake.operators.audit import get_accepted_loads
from offerlake.operators.normalise import (
    ATTRIBUTES,
    LINEAGE_COLUMNS,
    extract_attribute_rows,
)
from offerlake.plans import silver
from offerlake.portals import PORTALS, RawTables
from offerlake.sources.dataset import Dataset
from offerlake.sources.warehouse import Warehouse

_PORTALS_WITH_TEXT_LISTS = ("pracuj", "nofluff", "protocol")


def stage_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all portals' accepted raw rows into a common schema, dated by their source file."""
    return normalise.staged_offers(_get_accepted_rows(Dataset(spark, data_dir)))


def offer_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one offer per accepted raw row, with a cleaned title, portal id and stable key."""
    dataset = Dataset(spark, data_dir)
    return normalise.build_offer_headers(
        _get_accepted_rows(dataset), dataset.dimensions()
    )


def offer_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw row's seniority labels to standard levels."""
    return extract_attribute_rows(Dataset(spark, data_dir).raw(), "levels")


def offer_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw row's work modes: Remote, Hybrid, Office or Mobile."""
    return extract_attribute_rows(Dataset(spark, data_dir).raw(), "modes")


def offer_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw row's contract types from its contract list or salary entries."""
    return extract_attribute_rows(Dataset(spark, data_dir).raw(), "contracts")


def offer_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw row's working time labels to standard schedules."""
    return extract_attribute_rows(
        Dataset(spark, data_dir).raw("pracuj", "joinit"), "schedules"
    )


def offer_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw row's specialisation names."""
    return extract_attribute_rows(
        Dataset(spark, data_dir).raw("pracuj", "nofluff", "joinit"), "specs"
    )


def offer_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw row's locations as city, region and country."""
    return extract_attribute_rows(Dataset(spark, data_dir).raw(), "locations")


def offer_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw row's required and optional technologies."""
    return extract_attribute_rows(Dataset(spark, data_dir).raw(), "technologies")


def offer_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw row's benefits."""
    return extract_attribute_rows(
        Dataset(spark, data_dir).raw(*_PORTALS_WITH_TEXT_LISTS), "benefits"
    )


def offer_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw row's required and optional skills, stripping bullet markers."""
    return extract_attribute_rows(
        Dataset(spark, data_dir).raw(*_PORTALS_WITH_TEXT_LISTS), "requirements"
    )


def offer_responsibilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw row's responsibilities and mark them all as required."""
    responsibilities_df = extract_attribute_rows(
        Dataset(spark, data_dir).raw(*_PORTALS_WITH_TEXT_LISTS), "responsibilities"
    )
    return responsibilities_df.withColumn("requirement_type_id", lit(REQUIRED))


def salaries_pracuj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the salary range from each pracuj row's two-part salary string."""
    return _get_portal_salaries(Dataset(spark, data_dir), "pracuj").drop("item_index")


def salaries_nofluff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the salary range and currency from each nofluff salary string."""
    return _get_portal_salaries(Dataset(spark, data_dir), "nofluff")


def salaries_joinit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the salary range from each of joinit's English salary strings."""
    return _get_portal_salaries(Dataset(spark, data_dir), "joinit")


def salaries_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the salary range from each of protocol's salary objects."""
    return _get_portal_salaries(Dataset(spark, data_dir), "protocol")


def offer_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the salary ranges of all accepted offers to one table and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    silver.export_salaries(warehouse, dataset.raw(), dataset.table("audit_file_log"))
    return warehouse.salaries.read()


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all accepted raw rows into Silver and count each offer's attributes by type."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, dataset.raw())
    warehouse.audit.append(dataset.table("audit_file_log"))
    silver.build_silver(
        warehouse, portals=dataset.dimensions().known("portal", PORTALS)
    )
    count_exprs = (
        f"bigint(size({attribute})) AS {attribute}" for attribute in ATTRIBUTES
    )
    return warehouse.offers.read().selectExpr("portal", *LINEAGE_COLUMNS, *count_exprs)


def rerun_portal_slices(
    spark: SparkSession,
    data_dir: str,
    portals: tuple[str, ...] = ("pracuj", "protocol"),
    since: date = date(2026, 2, 23),
) -> DataFrame:
    """Reprocess the given portals' recent loads in a copy of Silver and flag rebuilt offers."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, dataset.raw(*portals))
    warehouse.audit.append(dataset.table("audit_file_log"))
    warehouse.offers.append(dataset.table("silver_offers"))
    silver.rebuild_slices(warehouse, DateRanges.between(since), portals, utc_now())
    # Copied offers have no source raw row, so their raw_id is null.
    return warehouse.offers.read().selectExpr(
        "portal",
        *LINEAGE_COLUMNS[1:],
        "url",
        "title",
        "company_name",
        "raw_id IS NOT NULL AS rebuilt",
    )


def replace_offer_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw rows' technologies into a copy of the technology table, dropping orphans."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.technologies.append(dataset.table("silver_technologies"))
    silver.replace_technologies(
        warehouse, dataset.table("silver_offers"), dataset.raw()
    )
    return warehouse.technologies.read().selectExpr(
        "offer_id",
        "technology_name",
        "requirement_type_id",
        "extracted_from_file_id IS NOT NULL AS replaced",
    )


def mark_files_processed(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2026, 4, 4, 21)
) -> DataFrame:
    """Mark files whose offers are in Silver as processed, in a copy of the audit log."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.audit.append(dataset.table("audit_file_log"))
    updated_df = silver.mark_processed(warehouse, dataset.table("silver_offers"), now)
    return (
        warehouse.audit.read()
        .select(
            "file_id",
            "file_name",
            "status",
            "is_processed_to_silver",
            "processed_to_silver_at",
        )
        .join(updated_df.selectExpr("file_id", "true AS updated"), "file_id", "left")
        .fillna({"updated": False})
    )


def _get_accepted_rows(dataset: Dataset) -> RawTables:
    return normalise.get_accepted_rows(
        dataset.raw(), get_accepted_loads(dataset.table("audit_file_log"))
    )


def _get_portal_salaries(dataset: Dataset, portal: str) -> DataFrame:
    return extract_attribute_rows(dataset.raw(portal), "salaries").drop("portal")

"""Queries that run data quality checks on Silver and report findings for review."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offerlake.frames import map_concurrently
from offerlake.functions.times import timestamp_literal
from offerlake.operators import checks, findings, normalise
from offerlake.operators.suggestions import suggest_members
from offerlake.plans import views
from offerlake.plans.gold import run_quality_gate
from offerlake.plans.receive import import_external_loads
from offerlake.plans.refresh import refresh_changed_dates
from offerlake.plans.reports import (
    get_all_findings,
    get_latest_warnings,
    report_warnings,
)
from offerlake.plans.silver import build_silver
from offerlake.plans.view_sql import STAGING_VIEWS
from offerlake.portals import PORTALS
from offerlake.sources.dataset import Dataset
from offerlake.sources.scratch import materialize
from offerlake.sources.warehouse import Warehouse


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed checks that block a date from being published to Gold."""
    warehouse = Warehouse.temporary(spark)
    run_quality_gate(
        warehouse, Dataset(spark, data_dir).silver("technologies", "salaries")
    )
    return warehouse.gate_failures.read()


def gate_failure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer, check and invalid value for each quality gate failure."""
    warehouse = Warehouse.temporary(spark)
    run_quality_gate(
        warehouse, Dataset(spark, data_dir).silver("technologies", "salaries")
    )
    id_casts = {name: col(name).cast("bigint") for name in ("offer_id", "row_id")}
    return warehouse.failure_rows.read().withColumns(id_casts)


def gate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate result and offer count for each date."""
    silver = Dataset(spark, data_dir).silver("technologies", "salaries")
    return checks.evaluate_quality_gate(silver.offers, checks.gate_failures(silver))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required Silver columns."""
    silver = Dataset(spark, data_dir).silver("technologies")
    return checks.find_violations(silver, checks.NOT_NULL_CHECKS).drop("bad_value")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Silver values outside their column's accepted values."""
    silver = Dataset(spark, data_dir).silver("technologies", "salaries")
    return checks.find_violations(silver, checks.ACCEPTED_VALUE_CHECKS)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate offers by portal, ID and date."""
    return checks.find_duplicate_offers(Dataset(spark, data_dir).table("silver_offers"))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan Silver rows that reference a missing offer, load or portal."""
    data = Dataset(spark, data_dir)
    silver = data.silver("technologies", "salaries")
    return checks.find_orphan_rows(
        silver, data.table("audit_file_log"), data.dimensions()
    )


def warning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write extracts of the latest day's ten warning lists and return their row counts."""
    return report_warnings(
        Warehouse.temporary(spark), _get_latest_warnings(Dataset(spark, data_dir))
    )


def warning_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's findings as JSON, flagging those within the extract's size limit."""
    return get_all_findings(_get_latest_warnings(Dataset(spark, data_dir)))


def warehouse_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Bronze, build Silver and return daily row counts for the ten diagnostic views."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    target_tables = {
        **{f"raw_offers_{portal}": table for portal, table in warehouse.bronze.items()},
        "audit_file_log": warehouse.audit,
        "dim_members": warehouse.members,
    }
    map_concurrently(
        spark, lambda name: target_tables[name].append(data.table(name)), target_tables
    )
    build_silver(warehouse, portals=warehouse.dimensions().known("portal", PORTALS))
    prefix = _unique_view_prefix()
    views.publish_views(warehouse, prefix, views.DIAGNOSTIC_VIEWS)
    return views.count_findings_per_day(warehouse, prefix)


def live_warehouse_views(
    spark: SparkSession, data_dir: str, published_at: datetime = datetime(2026, 3, 25)
) -> DataFrame:
    """What the staging and size views show before and after another writer adds the later rows."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    prefix = _unique_view_prefix()
    is_initial_load = col("loaded_at") < timestamp_literal(published_at)

    def load_and_refresh(predicate: Column) -> None:
        writer = Warehouse(spark, warehouse.root)
        rows_by_portal = {
            portal: raw_df.where(predicate) for portal, raw_df in data.raw().items()
        }
        import_external_loads(writer, data.table("audit_file_log"), rows_by_portal)
        refresh_changed_dates(writer, writer.dimensions())

    def snapshot_views(phase: str) -> DataFrame:
        summary_df = views.summarise_staging_and_size_views(warehouse, prefix)
        return materialize(summary_df.select(lit(phase).alias("phase"), "*"))

    warehouse.members.append(data.table("dim_members"))
    load_and_refresh(is_initial_load)
    views.publish_views(warehouse, prefix, [*STAGING_VIEWS, *views.SIZE_VIEWS])
    before_df = snapshot_views("BEFORE")
    load_and_refresh(~is_initial_load)
    return before_df.union(snapshot_views("AFTER"))


def suggest_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a likely dimension member for each unmatched technology, city and specialisation."""
    data = Dataset(spark, data_dir)
    return suggest_members(data.silver("technologies"), data.dimensions())


def missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows that lack mandatory fields and list the missing fields."""
    return findings.missing_fields(Dataset(spark, data_dir).raw())


def duplicate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offer IDs loaded more than once for the same portal and day."""
    return findings.duplicate_offers(Dataset(spark, data_dir).raw())


def unmapped_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find work schedule values that match no schedule rule."""
    return normalise.unmapped_schedules(
        Dataset(spark, data_dir).raw("pracuj", "joinit")
    )


def unmatched_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benefit names that match no pattern, ranked by frequency per day."""
    data = Dataset(spark, data_dir)
    counts_df = findings.unmatched_benefits(data.silver(), data.dimensions())
    return findings.with_day_rank(counts_df, "benefit_name")


def unmatched_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find technology names that match no pattern, ranked by frequency per day."""
    data = Dataset(spark, data_dir)
    counts_df = findings.unmatched_technologies(
        data.silver("technologies"), data.dimensions()
    )
    return findings.with_day_rank(counts_df, "technology_name")


def unmatched_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each offer's specialisation names that match no known alias."""
    data = Dataset(spark, data_dir)
    return findings.unmatched_specs(data.table("silver_offers"), data.dimensions())


def unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts, levels and work modes that are missing from the dimensions."""
    data = Dataset(spark, data_dir)
    return findings.unknown_labels(data.table("silver_offers"), data.dimensions())


def incomplete_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salaries with a missing field or unknown contract type, and include the offer URL."""
    data = Dataset(spark, data_dir)
    return findings.incomplete_salaries(data.silver("salaries"), data.dimensions())


def rejected_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List offers excluded from the daily demand fact, with the missing dimension."""
    data = Dataset(spark, data_dir)
    return findings.rejected_offers(data.silver("salaries"), data.dimensions())


def rejected_offers_loc(spark: SparkSession, data_dir: str) -> DataFrame:
    """List offers excluded from the daily city-level fact, with the missing dimension."""
    data = Dataset(spark, data_dir)
    return findings.rejected_offers(
        data.silver("salaries"), data.dimensions(), by_city=True
    )


def pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per pattern to identify unused and overly broad patterns."""
    data = Dataset(spark, data_dir)
    return findings.get_pattern_coverage(data.silver("technologies"), data.dimensions())


def _unique_view_prefix() -> str:
    """Return a unique prefix to avoid name collisions with other views in the caller's session."""
    return f"w{uuid4().hex}_"


def _get_latest_warnings(data: Dataset) -> dict[str, DataFrame]:
    return get_latest_warnings(
        data.raw(), data.silver("technologies", "salaries"), data.dimensions()
    )

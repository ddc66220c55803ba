"""Queries on landing files and their ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from offerlake.days import DateRanges
from offerlake.frames import collect_distinct_dates
from offerlake.operators import audit, completeness, landing
from offerlake.operators.admission import (
    judge_records,
    get_dedup_history,
    count_verdicts,
)
from offerlake.plans.load import load_files, read_loaded_records, read_record_verdicts
from offerlake.sources.dataset import Dataset
from offerlake.sources.warehouse import Warehouse


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landing files with portal, date and size, marking the one to load per portal and day."""
    return landing.file_manifest(Dataset(spark, data_dir).landing())


def landing_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each portal's JSON keys and value types, with first and last dates seen."""
    return landing.detect_schema_drift(
        Dataset(spark, data_dir).table("landing_records")
    )


def repeat_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each pending record would be loaded, or the reason it would be rejected."""
    verdicts_df = _classify_pending_records(Dataset(spark, data_dir))
    return verdicts_df.select("record_id", "portal", "file_date", "offer_id", "verdict")


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build audit rows for pending files with total, inserted, skipped and error record counts."""
    audit_log = Warehouse.temporary(spark).audit
    audit_log.append(
        audit.build_audit_rows(
            count_verdicts(_classify_pending_records(Dataset(spark, data_dir)))
        )
    )
    count_cols = (
        f"records_{name}" for name in ("total", "inserted", "skipped", "errors")
    )
    return audit_log.read().select(
        "file_name", "portal", "file_date", *count_cols, "status"
    )


def load_pracuj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending pracuj files into Bronze and return the new rows."""
    return _load_portal(Dataset(spark, data_dir), "pracuj")


def load_nofluff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending nofluff files into Bronze and return the new rows."""
    return _load_portal(Dataset(spark, data_dir), "nofluff")


def load_joinit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending joinit files into Bronze and return the new rows."""
    return _load_portal(Dataset(spark, data_dir), "joinit")


def load_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending protocol files into Bronze and return the new rows."""
    return _load_portal(Dataset(spark, data_dir), "protocol")


def apply_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load initial deliveries, then redeliveries, and return record verdicts before and after."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, data.raw())
    records_df = data.table("landing_records")
    arrival_window = Window.partitionBy("portal", "file_date").orderBy(
        "arrived_at", "file_name"
    )
    files_df = landing.deliveries(data.table("landing_files"))
    files_df = files_df.withColumn("is_first", row_number().over(arrival_window) == 1)

    load_files(warehouse, landing.Landing(files_df.where("is_first"), records_df))
    before_df = read_record_verdicts(warehouse, records_df).selectExpr(
        "record_id", "verdict verdict_before"
    )
    load_files(warehouse, landing.Landing(files_df.where("NOT is_first"), records_df))
    after_df = read_record_verdicts(warehouse, records_df).join(
        before_df, "record_id", "left"
    )
    file_cols = "file_name", "portal", "file_date"
    return after_df.selectExpr(
        "record_id",
        *file_cols,
        "verdict_before",
        "verdict AS verdict_after",
        "bronze_rows",
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise successful loads by day and portal, with a daily total."""
    return audit.load_summary(Dataset(spark, data_dir).table("audit_file_log"))


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, empty, unreadable, failed or late deliveries by portal and day."""
    data = Dataset(spark, data_dir)
    return completeness.find_delivery_gaps(data.landing(), data.table("audit_file_log"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load across the audit log, Bronze and Silver, and flag mismatches."""
    data = Dataset(spark, data_dir)
    audit_df = data.table("audit_file_log")
    offers_df = data.table("silver_offers")
    return completeness.reconcile_layers(audit_df, data.raw(), offers_df)


def _classify_pending_records(data: Dataset) -> DataFrame:
    files_df = audit.with_file_ids(
        landing.select_latest_files(data.table("landing_files"))
    )
    dedup_history = get_dedup_history(
        data.raw(), DateRanges.of(collect_distinct_dates(files_df, "file_date"))
    )
    return judge_records(files_df, data.table("landing_records"), dedup_history)


def _load_portal(data: Dataset, portal: str) -> DataFrame:
    warehouse = Warehouse.temporary(data.spark, data.raw(portal))
    load_files(warehouse, data.landing(), portals=[portal])
    return read_loaded_records(warehouse, portal)

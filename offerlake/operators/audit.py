"""Build and query the audit log, which has one row per file load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from offerlake.functions.times import timestamp_literal
from offerlake.operators import admission

SUCCESS = "SUCCESS"
SUCCESS_EMPTY = "SUCCESS_EMPTY"
PARTIAL = "PARTIAL"
ERROR = "ERROR"
# A load whose rows were deleted because its day was redelivered.
SUPERSEDED = "SUPERSEDED"
# Statuses of loads eligible for Silver, and of loads that completed successfully.
ACCEPTED_STATUSES = (SUCCESS, PARTIAL)
SUCCESS_STATUSES = (SUCCESS, SUCCESS_EMPTY)

DAILY_TOTAL = "SUMA"


def with_file_ids(files: DataFrame) -> DataFrame:
    """Add a `file_id` that is stable across retries but changes with the file's content.

    If the `delivery_digest` column is missing, it is derived from the arrival time.
    """
    if "delivery_digest" not in files.columns:
        files = files.withColumn("delivery_digest", xxhash64("arrived_at"))
    digest = xxhash64("file_name", "delivery_digest")
    return files.withColumn("file_id", shiftrightunsigned(digest, 1))


def build_audit_rows(verdict_counts: DataFrame) -> DataFrame:
    """Build one audit row per file in `admission.count_verdicts`, with counts and load status."""

    def sum_records(*verdicts: str) -> Column:
        return F.sum(when(col("verdict").isin(*verdicts), col("records")).otherwise(0))

    file_cols = "file_id", "file_name", "portal", "file_date", "delivery_digest"
    counts = verdict_counts.groupBy(
        *file_cols, col("arrived_at").alias("loaded_at")
    ).agg(
        F.sum("records").alias("records_total"),
        sum_records(admission.ADMITTED).alias("records_inserted"),
        sum_records(admission.REPEAT, admission.UNDATED).alias("records_skipped"),
        sum_records(admission.ERROR).alias("records_errors"),
    )
    status = (
        when(col("records_errors") > 0, ERROR)
        .when(col("records_inserted") == 0, SUCCESS_EMPTY)
        .otherwise(SUCCESS)
    )
    return counts.withColumns(
        {
            "status": status,
            "is_processed_to_silver": lit(False),
            "processed_to_silver_at": lit(None).cast("timestamp_ntz"),
        }
    )


def get_native_loads(audit: DataFrame) -> DataFrame:
    """Return the loads run by this warehouse. Loads migrated from another system have no digest."""
    return audit.where("delivery_digest IS NOT NULL")


def get_accepted_loads(
    audit: DataFrame, statuses: tuple[str, ...] = ACCEPTED_STATUSES
) -> DataFrame:
    """Return the portal, bronze_file_id and offer_date of the loads that Silver is built from."""
    accepted = audit.where(col("status").isin(*statuses) & isnotnull("file_date"))
    return accepted.selectExpr(
        "portal", "file_id AS bronze_file_id", "file_date AS offer_date"
    )


def build_processed_updates(
    audit: DataFrame, offers: DataFrame, now: datetime
) -> DataFrame:
    """Return the updated audit rows for loads that count as processed once `offers` are in Silver.

    If any load of a file reached Silver, all successful loads with that file name are marked.
    """
    silver_file_ids = offers.selectExpr("bronze_file_id AS file_id").distinct()
    file_names = audit.join(silver_file_ids, "file_id", "left_semi").select("file_name")
    pending_loads = audit.where(col("status").isin(*SUCCESS_STATUSES)).where(
        "records_total > 0 AND NOT is_processed_to_silver"
    )
    return pending_loads.join(file_names, "file_name", "left_semi").withColumns(
        {
            "is_processed_to_silver": lit(True),
            "processed_to_silver_at": timestamp_literal(now),
        }
    )


def load_summary(audit: DataFrame) -> DataFrame:
    """Return record counts per successful load, plus daily totals under the portal name SUMA."""
    loads = audit.where(col("status").isin(*SUCCESS_STATUSES) & isnotnull("file_date"))
    load_keys = ["file_date", "portal", "file_id"]
    counts = [
        F.sum(zeroifnull(f"records_{name}")).alias(name)
        for name in ("inserted", "skipped", "errors")
    ]
    summary = loads.groupingSets([load_keys, ["file_date"]], *load_keys).agg(*counts)
    return summary.fillna({"portal": DAILY_TOTAL})

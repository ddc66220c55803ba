"""Completeness checks: delivery gaps and reconciliation between Bronze and Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
)

from offerlake.functions.json_text import is_json_object
from offerlake.operators.audit import PARTIAL, SUCCESS_STATUSES
from offerlake.operators.landing import Landing, select_latest_files
from offerlake.portals import PORTALS, RawTables, union_portals
from offerlake.sources.scratch import materialize


def find_delivery_gaps(landing: Landing, audit: DataFrame) -> DataFrame:
    """Return each portal and day with no valid, on-time delivery in the landing files or audit log.

    Every portal is expected daily from the first delivery date to the last. A day is LATE by
    `days_late` if its first valid delivery arrived on a later date. Without one it is UNREADABLE,
    EMPTY, FAILED or ABSENT, and `outage_days` is the portal's number of consecutive such days.
    """
    files = select_latest_files(landing.files)
    file_validity = landing.records.groupBy("file_name").agg(
        bool_and(is_json_object("body")).alias("is_good")
    )
    landed = files.join(file_validity, "file_name", "left").selectExpr(
        "portal",
        "file_date",
        "arrived_at AS time",
        "is_good",
        "IF(is_good IS NULL, 'EMPTY', 'UNREADABLE') AS file_problem",
    )
    loaded = audit.where(col("portal").isin(*PORTALS) & isnotnull("file_date")).select(
        "portal",
        "file_date",
        col("loaded_at").alias("time"),
        col("status").isin(*SUCCESS_STATUSES, PARTIAL).alias("is_good"),
    )
    deliveries = materialize(
        landed.unionByName(loaded, allowMissingColumns=True)
        .groupBy("portal", "file_date")
        .agg(
            bool_or("is_good").alias("is_good"),
            expr("datediff(min(IF(is_good, date(time), NULL)), file_date)").alias(
                "days_late"
            ),
            coalesce(F.max("file_problem"), lit("FAILED")).alias("problem"),
        )
    )
    expected_deliveries = (
        deliveries.selectExpr("sequence(min(file_date), max(file_date)) AS days")
        .select(explode("days").alias("file_date"))
        .withColumn("portal", explode(lit(list(PORTALS))))
    )
    # Gaps and islands: all days of one outage share the same running count of valid days.
    running_valid_days = count_if("is_good").over(
        Window.partitionBy("portal").orderBy("file_date")
    )
    outage_window = Window.partitionBy("portal", "good_so_far")
    return (
        expected_deliveries.join(deliveries, ["portal", "file_date"], "left")
        .fillna({"is_good": False, "problem": "ABSENT"})
        .withColumn("good_so_far", running_valid_days)
        .withColumn("outage_days", count_if(~col("is_good")).over(outage_window))
        .where("NOT is_good OR days_late > 0")
        .selectExpr(
            "portal",
            "file_date",
            "IF(is_good, 'LATE', problem) AS problem",
            "days_late",
            "IF(is_good, NULL, int(outage_days)) AS outage_days",
        )
    )


def reconcile_layers(audit: DataFrame, raw: RawTables, offers: DataFrame) -> DataFrame:
    """Count each load's rows in Bronze and Silver, and how many are unmatched by id.

    A BRONZE_ONLY load is not built yet, a DIFFERENT load is stale, and a SILVER_ONLY load can no
    longer be rebuilt. Duplicate ids are compared by count, never joined row by row.
    """
    load_keys = ["portal", "file_id"]
    bronze = union_portals(
        raw, lambda _: ["source_file_id", "offer_id", lit(1), lit(0)]
    )
    silver = offers.select(
        "portal", "bronze_file_id", "source_offer_id", lit(0), lit(1)
    )
    counts = (
        bronze.union(silver)
        .toDF(*load_keys, "id", "bronze", "silver")
        .groupBy(*load_keys, "id")
        .agg(F.sum("bronze").alias("bronze"), F.sum("silver").alias("silver"))
        .withColumn("paired", expr("IF(id IS NULL, 0, least(bronze, silver))"))
        .groupBy(load_keys)
        .agg(
            expr("sum(bronze) AS bronze_rows"),
            expr("sum(silver) AS silver_rows"),
            expr("sum(bronze - paired) AS bronze_only"),
            expr("sum(silver - paired) AS silver_only"),
        )
    )
    state_sql = """CASE
        WHEN bronze_rows + silver_rows = 0 THEN 'NO_ROWS'
        WHEN silver_rows = 0 THEN 'BRONZE_ONLY'
        WHEN bronze_rows = 0 THEN 'SILVER_ONLY'
        WHEN bronze_only + silver_only > 0 THEN 'DIFFERENT'
        ELSE 'MATCHED' END"""
    return (
        audit.select(*load_keys, "file_date", "status", "records_inserted")
        .join(counts, load_keys, "full")
        .fillna(0, counts.columns[len(load_keys) :])
        .withColumn("state", expr(state_sql))
    )

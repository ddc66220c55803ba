"""Build new dimension rows: calendar dates and seed members."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    element_at,
    explode,
    expr,
    lit,
    month,
    quarter,
    weekday,
    weekofyear,
)

from offerlake.functions import labels
from offerlake.functions.lists import literal_map
from offerlake.functions.times import date_id
from offerlake.operators.ordering import with_row_number
from offerlake.portals import PORTALS

# Polish month names.
MONTH_NAMES = [
    "Styczeń",
    "Luty",
    "Marzec",
    "Kwiecień",
    "Maj",
    "Czerwiec",
    "Lipiec",
    "Sierpień",
    "Wrzesień",
    "Październik",
    "Listopad",
    "Grudzień",
]

# Members required by the Silver layer.
FIXED_MEMBERS = {
    "portal": list(PORTALS),
    "requirement_type": list(labels.REQUIREMENT_TYPE_MEMBERS.values()),
}

# Seed members for a new warehouse: one per standard label.
STANDARD_MEMBERS = {
    **FIXED_MEMBERS,
    "level": list(labels.LEVEL_RULES),
    "mode": list(labels.MODE_MEMBERS.values()),
    "contract": list(labels.CONTRACT_RULES),
}


def calendar(offers: DataFrame) -> DataFrame:
    """Build the date dimension: one row per day for the years the offers span, plus the next."""
    years = offers.selectExpr(
        "sequence(min(year(offer_date)), max(year(offer_date)) + 1) AS years"
    )
    dates = years.selectExpr("explode(years) AS year").selectExpr(
        "year",
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS date_actual",
    )
    date_col = col("date_actual")
    return dates.select(
        date_id("date_actual").alias("d_date_id"),
        date_col,
        dayofmonth(date_col).alias("day"),
        month(date_col).alias("month"),
        element_at(lit(MONTH_NAMES), month(date_col)).alias("month_name"),
        quarter(date_col).alias("quarter"),
        "year",
        weekofyear(date_col).alias("week"),
        (weekday(date_col) + 1).alias("day_of_week"),
        (weekday(date_col) >= 5).alias("is_weekend"),
    )


def create_member_names_df(
    spark: SparkSession, names: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Convert a mapping of dimension to member names into (dim_name, member_name) rows."""
    name_arrays = spark.range(1, numPartitions=1).select(explode(literal_map(names)))
    return name_arrays.selectExpr("key AS dim_name", "explode(value) AS member_name")


def seeds(offers: DataFrame) -> DataFrame:
    """Return (dim_name, member_name) for the fixed members and the offers' levels and contracts."""
    name_arrays = offers.selectExpr(
        "stack(2, 'level', levels, 'contract', contracts) AS (dim_name, names)"
    )
    observed_names = name_arrays.selectExpr("dim_name", "explode(names) AS member_name")
    return observed_names.union(
        create_member_names_df(offers.sparkSession, FIXED_MEMBERS)
    )


def build_new_members(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return candidates that are not yet members, with surrogate keys above the current maximum."""
    keys = ["dim_name", "member_name"]
    new_members = (
        candidates.select(*keys).dropna().distinct().join(members, keys, "left_anti")
    )
    max_id = members.agg(coalesce(F.max("member_id"), lit(0))).scalar()
    numbered = with_row_number(
        new_members.withColumn("highest_id", max_id), ["highest_id"], keys
    )
    return numbered.select(expr("highest_id + position AS member_id"), *keys)

"""Demand by city, employer and work mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    substring,
    try_divide,
)

from offerlake.analytics.pay import with_pay_units
from offerlake.functions import pay
from offerlake.functions.labels import MODES
from offerlake.functions.lists import or_empty
from offerlake.functions.text import normalize_name
from offerlake.functions.times import year_and_month
from offerlake.operators.dimensions import Dimensions, explode_members
from offerlake.operators.ordering import exact_quantiles
from offerlake.operators.silver import Silver
from offerlake.sources.scratch import materialize

SUBTOTAL = "ALL"
TRAILING_DAYS = 7


def city_market(silver: Silver, dimensions: Dimensions) -> DataFrame:
    """Compute offer and employer counts, pay disclosure rate and median pay per month and city."""
    offers_with_locations = dimensions.with_members(silver.dated().offers, "location")
    offers = materialize(
        explode_members(offers_with_locations, "location").select(
            *year_and_month("offer_date"),
            "d_location_id",
            "offer_id",
            normalize_name("company_name").alias("employer"),
        )
    )
    keys = ["year", "month", "d_location_id"]
    salaries = with_pay_units(silver.child_table("salaries"))
    medians = exact_quantiles(
        offers.join(salaries, "offer_id"), keys, {"median": ("units", 0.5)}
    )
    pay_flags = salaries.selectExpr("offer_id", "true AS has_pay").distinct()
    counts = (
        offers.join(pay_flags, "offer_id", "left")
        .groupBy(keys)
        .agg(
            count("*").alias("offers"),
            count_distinct("employer").alias("employers"),
            (count("has_pay") / count("*")).alias("pay_share"),
        )
    )
    pay_medians = medians.select(
        *keys, pay.to_monthly_pay("median").alias("pay_median")
    )
    return counts.join(pay_medians, keys, "left")


def offer_subtotals(offers: DataFrame) -> DataFrame:
    """Count distinct offers over a cube of month, level, mode and contract; ALL marks subtotals.

    Offers are pre-aggregated by their arrays of values. Each group contributes to a cell at most
    once, so the subtotals are plain sums.
    """
    cube_columns = {
        "offer_month": array(
            substring(col("offer_date").cast("string"), 1, len("YYYY-MM"))
        ),
        "level_name": "levels",
        "mode_name": "modes",
        "contract_name": "contracts",
    }
    arrays = (or_empty(items).alias(name) for name, items in cube_columns.items())
    cells = offers.where("offer_date IS NOT NULL").groupBy(*arrays).count()
    for name in cube_columns:
        with_subtotal = array_union(array_compact(name), array(lit(SUBTOTAL)))
        cells = cells.withColumn(name, explode(with_subtotal))
    return cells.groupBy(*cube_columns).agg(F.sum("count").alias("offers"))


def top_employers(silver: Silver, top_n: int = 20) -> DataFrame:
    """Return the top employers by offers per portal and month, with share and pay disclosure rate."""
    salaries = silver.child_table("salaries").where("salary_min IS NOT NULL")
    pay_flags = salaries.selectExpr("offer_id", "true AS has_pay").distinct()
    keys = ["year", "month", "portal"]
    employers = materialize(
        silver.dated()
        .offers.withColumn("employer", normalize_name("company_name"))
        .where("employer IS NOT NULL")
        .join(pay_flags, "offer_id", "left")
        .groupBy(*year_and_month("offer_date"), "portal", "employer")
        .agg(count("*").alias("offers"), count("has_pay").alias("paid_offers"))
    )
    # Spark pushes the rank limit down, so each task shuffles only its local top N per group.
    rank_window = Window.partitionBy(keys).orderBy(desc("offers"), "employer")
    return (
        employers.withColumn("employer_rank", row_number().over(rank_window))
        .where(col("employer_rank") <= top_n)
        .join(employers.groupBy(keys).agg(F.sum("offers").alias("total")), keys)
        .selectExpr(
            *keys,
            "employer",
            "employer_rank",
            "offers",
            "offers / total AS share",
            "paid_offers / offers AS pay_share",
        )
    )


def fill_missing_dates(daily: DataFrame) -> DataFrame:
    """Zero-fill each portal's daily counts over the overall `offer_date` range."""
    min_date, max_date = (
        daily.agg(agg_fn("offer_date")).scalar() for agg_fn in (F.min, F.max)
    )
    portals = (
        daily.select("portal")
        .distinct()
        .withColumn("days", sequence(min_date, max_date))
    )
    date_spine = portals.select("portal", explode("days").alias("offer_date"))
    return date_spine.join(daily, ["portal", "offer_date"], "left").fillna(0)


def rolling_mode_share(offers: DataFrame) -> DataFrame:
    """Count offers per day, portal and work mode, with a 7-day rolling count and share."""
    daily = materialize(
        offers.where("offer_date IS NOT NULL")
        .groupBy("portal", "offer_date")
        .agg(
            count("*").alias("all_offers"),
            *(count_if(array_contains("modes", mode)).alias(mode) for mode in MODES),
        )
    )
    by_mode = fill_missing_dates(daily).unpivot(
        ["portal", "offer_date", "all_offers"], list(MODES), "mode_name", "offers"
    )
    rolling_window = (
        Window.partitionBy("portal", "mode_name")
        .orderBy("offer_date")
        .rowsBetween(1 - TRAILING_DAYS, Window.currentRow)
    )
    rolling_count = F.sum("offers").over(rolling_window)
    return by_mode.select(
        col("offer_date").alias("report_date"),
        "portal",
        "mode_name",
        "offers",
        rolling_count.alias("offers_7d"),
        try_divide(rolling_count, F.sum("all_offers").over(rolling_window)).alias(
            "share_7d"
        ),
    )

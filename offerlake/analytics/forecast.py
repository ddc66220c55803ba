"""Forecasts of daily new offer counts per portal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, median, try_divide, weekday, when

from offerlake.analytics.market import fill_missing_dates
from offerlake.sources.scratch import materialize

HORIZON_DAYS = 14
# Lookback window used to estimate a portal's current level.
LEVEL_DAYS = 28


def demand_forecast(offers: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Backtest on the last `horizon_days` of data, returning forecast and actual offer counts.

    The forecast is the market-wide baseline for that weekday times the portal's recent share of
    it. Both are medians, which makes them robust to a full crawl or a missed delivery.
    Falls back to the portal's recent daily mean when there is not enough history.
    """
    counts = (
        offers.where("offer_date IS NOT NULL").groupBy("portal", "offer_date").count()
    )
    daily = materialize(counts)
    age = datediff(daily.agg(F.max("offer_date")).scalar(), "offer_date")
    daily_filled = materialize(
        fill_missing_dates(daily).withColumns(
            {"age": age, "weekday": weekday("offer_date")}
        )
    )
    history = daily_filled.where(col("age") >= horizon_days)

    market_totals = history.groupBy("offer_date", "weekday").agg(
        F.sum("count").alias("total")
    )
    weekday_baseline = market_totals.groupBy("weekday").agg(
        median("total").alias("usual")
    )
    recent_count = when(col("age") < horizon_days + LEVEL_DAYS, col("count"))
    portal_stats = (
        history.join(weekday_baseline, "weekday")
        .groupBy("portal")
        .agg(
            median(try_divide(recent_count, "usual")).alias("share"),
            avg(recent_count).alias("mean"),
            F.sum("count").alias("seen"),
        )
        .where("seen > 0")
    )
    return (
        daily_filled.where(col("age") < horizon_days)
        .join(portal_stats, "portal")
        .join(weekday_baseline, "weekday", "left")
        .selectExpr(
            "portal",
            "offer_date AS forecast_date",
            "count AS actual_offers",
            "coalesce(usual * share, mean) AS forecast_offers",
        )
    )

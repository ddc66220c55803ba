"""Build the market dashboard table using only the stored star schema."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from offerlake.operators.facts import DIMENSION_KEYS
from offerlake.sources.warehouse import Warehouse


def publish_dashboard(warehouse: Warehouse) -> None:
    """Write monthly demand and pay per cube cell, with dimension names and month-over-month ratios.

    The two facts assign specialisations differently, so a cell may appear in only one of them.
    """
    demand, pay = (
        warehouse.facts[name].read() for name in ("month_offers", "month_salaries")
    )
    cells = (
        demand.join(pay, ["year", "month", *DIMENSION_KEYS], "full")
        .withColumnRenamed("offer_count", "salary_rows")
        .fillna(0, ["total_offers", "salary_rows"])
    )
    prev_month_window = Window.partitionBy(*DIMENSION_KEYS).orderBy(
        expr("12 * year + month")
    )
    prev_month_window = prev_month_window.rangeBetween(-1, -1)

    def ratio_to_prev_month(value: Column) -> Column:
        return try_divide(value, F.max(value).over(prev_month_window))

    months = (
        warehouse.calendar.read().where("day = 1").select("year", "month", "month_name")
    )
    dashboard_df = cells.withColumns(
        {
            "offers_ratio": ratio_to_prev_month(col("total_offers")),
            "pay_ratio": ratio_to_prev_month(
                col("salary_min_median") + col("salary_max_median")
            ),
        }
    ).join(months, ["year", "month"], "left")
    dimensions = warehouse.dimensions()
    for kind in ("spec", "level", "mode", "contract"):
        dashboard_df = dashboard_df.join(
            dimensions.ids(kind, f"{kind}_name"), f"d_{kind}_id", "left"
        )
    warehouse.dashboard.overwrite(dashboard_df)

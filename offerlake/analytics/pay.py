"""Pay analyses. A salary row's pay is the midpoint of its range, in PLN per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    lag,
    percentile_approx,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from offerlake.functions import pay
from offerlake.functions.labels import B2B, EMPLOYMENT
from offerlake.functions.times import period_names, year_and_month
from offerlake.operators.ordering import exact_quantiles
from offerlake.operators.silver import Silver
from offerlake.sources.scratch import materialize

# Pay that differs from its peer group's median by more than this factor is treated as an error.
OUTLIER_FACTOR = 5

QUANTILES = {"pay_p10": 0.1, "pay_p50": 0.5, "pay_p90": 0.9}
# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def with_pay_units(salaries: DataFrame) -> DataFrame:
    """Filter to salary rows with comparable pay and add their midpoint as `units`."""
    return salaries.where(pay.is_comparable()).withColumn(
        "units", pay.to_midpoint_units()
    )


def contract_pay_gap(silver: Silver) -> DataFrame:
    """Compare median B2B and employment pay per month and portal, for offers that list both."""
    pay_by_contract = (
        with_pay_units(silver.child_table("salaries"))
        .where(col("contract_type").isin(B2B, EMPLOYMENT) & (col("units") > 0))
        .groupBy("offer_id")
        .agg(
            expr(f"avg(units) FILTER (WHERE contract_type = '{B2B}') AS b2b"),
            expr(f"avg(units) FILTER (WHERE contract_type = '{EMPLOYMENT}') AS uop"),
        )
        .dropna()
    )
    offers = silver.dated().offers.select(
        "offer_id", *year_and_month("offer_date"), "portal"
    )
    pay_ratios = offers.join(pay_by_contract, "offer_id").withColumn(
        "ratio", expr("b2b / uop")
    )
    keys = ["year", "month", "portal"]
    medians = {name: (name, 0.5) for name in ("b2b", "uop", "ratio")}
    return exact_quantiles(pay_ratios, keys, medians).select(
        *keys,
        col("value_count").alias("offers"),
        pay.to_monthly_pay("b2b").alias("b2b_median"),
        pay.to_monthly_pay("uop").alias("uop_median"),
        col("ratio").alias("ratio_median"),
    )


def repost_pay_changes(silver: Silver) -> DataFrame:
    """Return each repost of a source offer id, with days elapsed and pay change since the last."""
    salaries = with_pay_units(silver.child_table("salaries"))
    max_pay = salaries.groupBy("offer_id").agg(F.max("units").alias("units"))
    source_keys = ["portal", "source_offer_id"]
    appearances = (
        silver.dated()
        .offers.where("source_offer_id != ''")
        .join(max_pay, "offer_id", "left")
        .groupBy(*source_keys, "offer_date")
        .agg(F.max("units").alias("units"))
    )
    # Rows are deduplicated at this point, so each id has at most one row per day.
    date_window = Window.partitionBy(source_keys).orderBy("offer_date")
    previous_units = lag("units").over(date_window)
    return appearances.select(
        *source_keys,
        "offer_date",
        row_number().over(date_window).alias("appearance"),
        datediff("offer_date", lag("offer_date").over(date_window)).alias("days_since"),
        pay.to_monthly_pay("units").alias("pay"),
        pay.to_monthly_pay(previous_units).alias("previous_pay"),
        try_divide("units", previous_units).alias("pay_ratio"),
    ).where("appearance > 1")


def salary_outliers(silver: Silver, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return salaries that are non-positive, reversed or far from their month/contract median."""
    salaries = with_pay_units(silver.dated().children("salaries")).withColumn(
        "peers", struct(trunc("offer_date", "month"), "contract_type")
    )
    medians = materialize(
        exact_quantiles(salaries, ["peers"], {"median": ("units", 0.5)})
    )
    units, median = col("units"), col("median")
    reason = (
        when(expr("least(salary_min, salary_max) <= 0"), "NOT_POSITIVE")
        .when(expr("salary_min > salary_max"), "REVERSED")
        .when(units * factor < median, "LOW")
        .when(units > median * factor, "HIGH")
    )
    return (
        salaries.join(medians, "peers")
        .select(
            silver.child_key("salaries"),
            "offer_id",
            pay.to_monthly_pay(units).alias("pay"),
            pay.to_monthly_pay(median).alias("peer_median"),
            reason.alias("reason"),
        )
        .where("reason IS NOT NULL")
    )


def pay_quantiles(silver: Silver) -> DataFrame:
    """Compute approximate pay quantiles per contract type by month, by year and for all time."""
    salaries = with_pay_units(silver.dated().children("salaries")).where(
        "contract_type IS NOT NULL"
    )
    estimates = percentile_approx(
        pay.to_monthly_pay("units"), [*QUANTILES.values()], QUANTILE_ACCURACY
    )
    return (
        salaries.withColumn("period_name", explode(period_names("offer_date")))
        .groupBy("contract_type", "period_name")
        .agg(
            count("*").alias("salary_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )

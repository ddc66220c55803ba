"""Technology analyses: demand, co-occurrence, employer counts and pay."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    trunc,
    when,
    zeroifnull,
)

from offerlake.analytics.pay import with_pay_units
from offerlake.analytics.stacks import (
    count_offers_by_stack,
    get_technology_ids,
    with_stacks,
    with_vectors,
)
from offerlake.functions import pay
from offerlake.functions.lists import or_empty
from offerlake.functions.text import normalize_name
from offerlake.functions.times import period_names, year_and_month
from offerlake.operators.dimensions import Dimensions, explode_members
from offerlake.operators.ordering import exact_quantiles
from offerlake.operators.silver import Silver
from offerlake.operators.specialisation import with_spec
from offerlake.sources.scratch import materialize

QUARTILES = {"pay_p25": 0.25, "pay_median": 0.5, "pay_p75": 0.75}

# A sketch of 2^14 buckets takes 16 kB at most and has a standard error below 1%.
HLL_LG_CONFIG_K = 14


def technology_ranking(
    silver: Silver, dimensions: Dimensions, top_n: int = 10
) -> DataFrame:
    """Rank top technologies per specialisation and month, with current and prior-month shares."""
    silver_with_spec = silver.with_offers(with_spec(silver.dated().offers, dimensions))
    # Also count every offer under a null technology to compute the totals in the same pass.
    technologies = array_append(or_empty("technology_ids"), lit(None).cast("bigint"))
    counts = (
        with_stacks(silver_with_spec, dimensions, "left")
        .withColumn("d_technology_id", explode(technologies))
        .groupBy(
            trunc("offer_date", "month").alias("period"), "d_spec_id", "d_technology_id"
        )
        .agg(count("*").alias("offers"))
    )
    lag_window = Window.partitionBy("d_spec_id", "d_technology_id").orderBy("period")
    is_consecutive = add_months(lag("period").over(lag_window), 1) == col("period")
    counts = counts.withColumn(
        "before", when(is_consecutive, lag("offers").over(lag_window))
    )

    spec_month_window = Window.partitionBy("period", "d_spec_id")

    def compute_share(count_col: str) -> Column:
        total = F.max(when(isnull("d_technology_id"), col(count_col))).over(
            spec_month_window
        )
        return zeroifnull(count_col) / total

    rank = row_number().over(
        spec_month_window.orderBy(desc("offers"), "d_technology_id")
    )
    return (
        counts.withColumns(
            {
                "share": compute_share("offers"),
                "previous_share": compute_share("before"),
            }
        )
        .where("d_technology_id IS NOT NULL")
        .withColumn("tech_rank", rank)
        .where(col("tech_rank") <= top_n)
        .select(
            *year_and_month("period"),
            "d_spec_id",
            "d_technology_id",
            "tech_rank",
            "offers",
            "share",
            "previous_share",
        )
    )


def technology_pay(silver: Silver, dimensions: Dimensions) -> DataFrame:
    """Compute exact pay quartiles per technology and level."""
    salaries = with_pay_units(silver.child_table("salaries")).select(
        "offer_id", "units"
    )
    ids_with_pay = salaries.select("offer_id").distinct()
    silver_with_pay = silver.with_offers(silver.offers.join(ids_with_pay, "offer_id"))
    offers = materialize(
        dimensions.with_members(
            with_stacks(silver_with_pay, dimensions), "level"
        ).select("offer_id", "technology_ids", "level_ids")
    )
    keys = ["d_technology_id", "d_level_id"]
    offer_counts = explode_members(offers, "technology", "level").groupBy(keys).count()
    salary_rows = explode_members(
        offers.join(salaries, "offer_id"), "technology", "level"
    )
    return (
        exact_quantiles(
            salary_rows, keys, {name: ("units", p) for name, p in QUARTILES.items()}
        )
        .join(offer_counts, keys)
        .select(
            *keys,
            col("value_count").alias("salary_rows"),
            col("count").alias("offers"),
            *(pay.to_monthly_pay(name).alias(name) for name in QUARTILES),
        )
    )


def technology_pairs(silver: Silver, dimensions: Dimensions) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of technologies.

    Avoids exploding each offer into pairs: summing the stack vectors of the offers that mention a
    technology gives its row of the co-occurrence matrix, with partial sums before the shuffle.
    """
    technology_ids = get_technology_ids(dimensions)
    stacks = materialize(count_offers_by_stack(with_stacks(silver, dimensions)))
    stack_sum = Summarizer.normL1(col("vector"), col("offers").cast("double"))
    matrix = materialize(
        explode_members(with_vectors(stacks, technology_ids), "technology")
        .groupBy("d_technology_id")
        .agg(
            F.sum("offers").alias("offers"),
            vector_to_array(stack_sum).alias("together"),
        )
        .join(dimensions.ids("technology", "name"), "d_technology_id")
    )
    left = matrix.selectExpr(
        "name AS technology_a",
        "offers AS offers_a",
        "posexplode(together) AS (axis, shared)",
    )
    right = matrix.selectExpr(
        "d_technology_id", "name AS technology_b", "offers AS offers_b"
    )
    total_offers = stacks.agg(F.sum("offers")).scalar()
    return (
        left.withColumn(
            "d_technology_id", get(lit(technology_ids).cast("array<bigint>"), "axis")
        )
        .join(right, "d_technology_id")
        .where("shared > 0 AND technology_a < technology_b")
        .select(
            "technology_a",
            "technology_b",
            col("shared").cast("bigint").alias("offers"),
            "offers_a",
            "offers_b",
            (expr("shared / offers_a / offers_b") * total_offers).alias("lift"),
        )
    )


def technology_bundles(
    silver: Silver, dimensions: Dimensions, support_divisor: int = 100
) -> DataFrame:
    """Mine frequent technology itemsets with at least two offers and 1/`support_divisor` support."""
    stacks = materialize(with_stacks(silver, dimensions).select("technology_ids"))
    total_offers = max(stacks.count(), 1)
    min_offers = max(2, math.ceil(total_offers / support_divisor))
    # Subtract 0.5 so that the support fraction rounds back up to exactly `min_offers`.
    min_support = min(1.0, (min_offers - 0.5) / total_offers)
    itemsets = (
        FPGrowth(itemsCol="technology_ids", minSupport=min_support)
        .fit(stacks)
        .freqItemsets
    )
    return (
        itemsets.where((size("items") > 1) & (col("freq") >= min_offers))
        .withColumn("d_technology_id", explode("items"))
        .join(dimensions.ids("technology", "name"), "d_technology_id")
        .groupBy("items", "freq")
        .agg(array_join(sort_array(collect_list("name")), " | ").alias("bundle"))
        .selectExpr(
            "bundle",
            "size(items) AS bundle_size",
            "freq AS offers",
            f"freq / {total_offers} AS support",
        )
    )


def build_employer_sketches(silver: Silver, dimensions: Dimensions) -> DataFrame:
    """Compute the offer count and a HyperLogLog sketch of employers per technology and month."""
    offers = silver.dated().offers.withColumn(
        "employer", normalize_name("company_name")
    )
    silver_with_employer = silver.with_offers(offers.where("employer IS NOT NULL"))
    return (
        explode_members(with_stacks(silver_with_employer, dimensions), "technology")
        .groupBy("d_technology_id", trunc("offer_date", "month").alias("month"))
        .agg(
            count("*").alias("offers"),
            hll_sketch_agg("employer", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_distinct_employers(sketches: DataFrame) -> DataFrame:
    """Roll up offers and approximate distinct employers per technology by month, year and overall."""
    return (
        sketches.withColumn("period_name", explode(period_names("month")))
        .groupBy("d_technology_id", "period_name")
        .agg(
            F.sum("offers").alias("offers"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("employers"),
        )
    )

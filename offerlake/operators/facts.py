"""Build the fact tables of the star schema.

An offer has one specialisation but is counted once per combination of its levels, work modes and
contracts, and is excluded if any of these is missing. A day's fact rows therefore do not sum to
its offer count.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    rint,
    struct,
    try_element_at,
)

from offerlake.days import Grain
from offerlake.frames import union_all
from offerlake.functions import labels, pay
from offerlake.functions.lists import literal_map
from offerlake.functions.times import date_id
from offerlake.operators.dimensions import OFFER_LISTS, Dimensions, explode_members
from offerlake.operators.ordering import exact_quantiles
from offerlake.operators.silver import Silver
from offerlake.operators.specialisation import by_priority, with_spec
from offerlake.sources.scratch import materialize

DIMENSION_KEYS = ("d_spec_id", "d_level_id", "d_mode_id", "d_contract_id")
ON_SITE_MODES = (labels.HYBRID, labels.OFFICE)

# A late-arriving offer reached Silver after its offer date, when that day's facts already existed.
IS_LATE = "date(created_at) > offer_date"

COUNT_COLUMNS = ("total_offers", "offer_count")
MEDIAN_COLUMNS = ("salary_min_median", "salary_max_median")

# Target number of offer and mention rows per task when building the bridge table.
ROWS_PER_TASK = 500_000

_PERIOD_IDS = {"day": "d_date_id", "month": "year * 100 + month", "year": "year"}


def day_offers(silver: Silver, dimensions: Dimensions) -> DataFrame:
    """Count offers by day, specialisation (chosen by priority), level, work mode and contract."""
    profiles = with_spec(
        _count_offers_by_profile(silver.dated().offers), dimensions, by_priority
    )
    dim_names = "level", "mode", "contract"
    exploded = explode_members(
        dimensions.with_members(profiles, *dim_names), *dim_names
    )
    return _aggregate_daily(exploded, DIMENSION_KEYS, F.sum("count"))


def day_offers_loc(silver: Silver, dimensions: Dimensions) -> DataFrame:
    """Count hybrid and office offers by day, city, specialisation, level, mode and contract."""
    on_site_modes = lit(list(ON_SITE_MODES))
    offers = silver.dated().offers.where(arrays_overlap("modes", on_site_modes))
    profiles = _count_offers_by_profile(offers, "locations")
    profiles = profiles.withColumn("modes", array_intersect("modes", on_site_modes))
    dim_names = "location", "level", "mode", "contract"
    exploded = explode_members(
        dimensions.with_members(with_spec(profiles, dimensions), *dim_names), *dim_names
    )
    return _aggregate_daily(
        exploded, ("d_location_id", *DIMENSION_KEYS), F.sum("count")
    )


def day_technologies(silver: Silver, dimensions: Dimensions) -> DataFrame:
    """Count mentions (not offers) by day, technology, requirement type and specialisation.

    Mentions are scanned once and pre-aggregated, and only their distinct spellings are matched.
    """
    silver_with_spec = silver.with_offers(with_spec(silver.dated().offers, dimensions))
    keys = "requirement_type_id", "d_spec_id"
    mentions = silver_with_spec.children("technologies").groupBy(
        "offer_date", "technology_name", *keys
    )
    mentions = materialize(mentions.count())
    spellings = dimensions.match_spellings(mentions, "technology_name", "technology")
    matched = mentions.join(spellings, "technology_name")
    counts = _aggregate_daily(matched, ("d_technology_id", *keys), F.sum("count"))

    type_names = literal_map(labels.REQUIREMENT_TYPE_MEMBERS)
    return (
        counts.withColumn(
            "type_name", try_element_at(type_names, "requirement_type_id")
        )
        .join(dimensions.ids("requirement_type", "type_name"), "type_name")
        .withColumnRenamed("d_requirement_type_id", "d_req_type_id")
        .select(
            "d_date_id", "d_technology_id", "d_req_type_id", "d_spec_id", "total_offers"
        )
    )


def day_benefits(silver: Silver, dimensions: Dimensions) -> DataFrame:
    """Count mentions (not offers) by day and benefit."""
    mentions = silver.dated().children("benefits")
    spellings = dimensions.spellings(mentions, "benefit_name", "benefit")
    return _aggregate_daily(
        mentions.join(spellings, "benefit_name"), ["d_benefit_id"], count("*")
    )


def day_salaries(silver: Silver, dimensions: Dimensions) -> DataFrame:
    """Compute exact medians of monthly salary bounds, and row counts, by day and dimension keys.

    The contract comes from the salary row, not the offer. Net and gross salaries are pooled.
    """
    offers = dimensions.with_members(
        with_spec(silver.dated().offers, dimensions), "level", "mode"
    )
    salaries = _filter_comparable_salaries(
        silver.with_offers(offers).children("salaries"), dimensions
    )
    bounds = {bound: pay.units(bound) for bound in ("salary_min", "salary_max")}
    exploded = explode_members(salaries.withColumns(bounds), "level", "mode")
    quantiles = {f"{bound}_median": (bound, 0.5) for bound in bounds}
    return exact_quantiles(exploded, ["offer_date", *DIMENSION_KEYS], quantiles).select(
        date_id("offer_date").alias("d_date_id"),
        *DIMENSION_KEYS,
        *(
            _round_to_zloty(pay.to_monthly_pay(median)).alias(median)
            for median in quantiles
        ),
        col("value_count").alias("offer_count"),
    )


def build_offer_member_bridge(
    silver: Silver, dimensions: Dimensions, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Build the bridge table with one row per offer and matched dimension member."""
    offers = dimensions.with_members(silver.offers, *OFFER_LISTS)
    member_ids = concat(*(f"{dimension}_ids" for dimension in OFFER_LISTS))
    bridge_dfs = [offers.select("offer_id", explode(member_ids))]
    for kind, dimension in (("technologies", "technology"), ("benefits", "benefit")):
        bridge_dfs.append(
            _match_mentions_to_members(
                silver, dimensions, kind, dimension, rows_per_task
            )
        )
    return (
        union_all(df.toDF("offer_id", "member_id") for df in bridge_dfs)
        .join(dimensions.members, "member_id")
        .select("offer_id", "dim_name", "member_id", "member_name")
    )


def monthly_salaries(salaries: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the rows eligible for the salary facts, with both bounds in PLN per month."""
    return _filter_comparable_salaries(salaries, dimensions).select(
        "salary_id",
        "offer_id",
        "d_contract_id",
        pay.to_monthly_pay(pay.units("salary_min")).alias("salary_min_monthly"),
        pay.to_monthly_pay(pay.units("salary_max")).alias("salary_max_monthly"),
    )


def roll_up(fact: DataFrame, grain: Grain) -> DataFrame:
    """Roll up a fact table from daily to monthly grain, or from monthly to yearly.

    Counts are summed. Salaries are the unweighted median of the finer-grained medians, of which
    there are at most 31 per group.
    """
    period_columns = ["year"]
    if grain == "month":
        period_columns = [
            expr("int(d_date_id div 10000) AS year"),
            expr("int(d_date_id div 100 % 100) AS month"),
        ]
    columns = fact.columns
    keys = [name for name in columns if name.startswith("d_") and name != "d_date_id"]
    return fact.groupBy(*period_columns, *keys).agg(
        *(
            _round_to_zloty(_small_group_median(name)).alias(name)
            for name in columns
            if name in MEDIAN_COLUMNS
        ),
        *(F.sum(name).alias(name) for name in columns if name in COUNT_COLUMNS),
    )


def compute_control_totals(fact: DataFrame, grain: Grain) -> DataFrame:
    """Compute per-period control totals: the row count and sums of the count and median columns."""
    count_column = next(name for name in COUNT_COLUMNS if name in fact.columns)
    min_median, max_median = (
        name if name in fact.columns else "bigint(NULL)" for name in MEDIAN_COLUMNS
    )
    return fact.groupBy(expr(f"{_PERIOD_IDS[grain]} AS period_id")).agg(
        expr("count(*) AS fact_rows"),
        expr(f"sum({count_column}) AS total"),
        expr(f"sum({min_median}) AS min_median_sum"),
        expr(f"sum({max_median}) AS max_median_sum"),
    )


def diff_by_period(before: DataFrame, after: DataFrame, grain: Grain) -> DataFrame:
    """Count added, removed and changed fact rows per period, with the totals before and after."""
    measures = [
        name for name in (*COUNT_COLUMNS, *MEDIAN_COLUMNS) if name in after.columns
    ]
    keys = [name for name in after.columns if name not in measures]
    old, new = (
        fact.select(*keys, struct(*measures).alias(name))
        for name, fact in (("old", before), ("new", after))
    )
    return (
        old.join(new, keys, "full")
        .groupBy(expr(f"{_PERIOD_IDS[grain]} AS period_id"))
        .agg(
            expr("count_if(old IS NULL) AS rows_added"),
            expr("count_if(new IS NULL) AS rows_removed"),
            expr("count_if(old != new) AS rows_changed"),
            expr(f"sum(nvl(old.{measures[0]}, 0)) AS total_before"),
            expr(f"sum(nvl(new.{measures[0]}, 0)) AS total_after"),
        )
    )


def _match_mentions_to_members(
    silver: Silver,
    dimensions: Dimensions,
    kind: str,
    dimension: str,
    rows_per_task: int,
) -> DataFrame:
    """Return the distinct (offer, member) pairs matched by mentions in the `kind` child table.

    Spark sizes partitions by compressed bytes, and ids compress so well that one task would have
    to hold millions of pairs. The partition count is therefore derived from the row count.
    """
    name_column = f"{dimension}_name"
    mentions = silver.child_table(kind)
    offers = silver.offers.select("offer_id")
    min_partitions = ceil(
        mentions.select("offer_id").union(offers).count() / rows_per_task
    )
    num_partitions = max(
        min_partitions, offers.sparkSession.sparkContext.defaultParallelism
    )

    matched = mentions.join(
        dimensions.spellings(mentions, name_column, dimension), name_column
    )
    pairs = matched.select("offer_id", f"d_{dimension}_id")
    pairs = pairs.repartition(num_partitions, "offer_id").distinct()
    if kind not in silver.child_tables:
        return pairs
    return pairs.join(
        offers.repartition(num_partitions, "offer_id").hint("merge"),
        "offer_id",
        "left_semi",
    )


def _count_offers_by_profile(offers: DataFrame, *extra_columns: str) -> DataFrame:
    """Count offers by date and dimension arrays, so each combination is matched only once."""
    array_columns = "specs", "levels", "modes", "contracts", *extra_columns
    return offers.groupBy("offer_date", *array_columns).count()


def _aggregate_daily(df: DataFrame, keys: Sequence[str], agg_expr: Column) -> DataFrame:
    totals = df.groupBy("offer_date", *keys).agg(agg_expr.alias("total_offers"))
    return totals.select(
        date_id("offer_date").alias("d_date_id"), *keys, "total_offers"
    )


def _filter_comparable_salaries(
    salaries: DataFrame, dimensions: Dimensions
) -> DataFrame:
    contracts = dimensions.ids("contract", "contract_type")
    return salaries.where(pay.is_comparable()).join(contracts, "contract_type")


def _small_group_median(column: str) -> Column:
    """Compute a small group's median. The built-in `median` is far slower with many groups."""
    values = f"sort_array(collect_list({column}))"
    return expr(
        f"({values}[int((count(*) - 1) / 2)] + {values}[int(count(*) / 2)]) / 2"
    )


def _round_to_zloty(amount: Column) -> Column:
    """Round to the nearest whole PLN using half-even rounding."""
    return rint(amount).cast("bigint")

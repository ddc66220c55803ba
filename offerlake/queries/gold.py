"""Queries that build the star schema, from single tables to the end-to-end daily job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from offerlake.days import ALL_DATES, DateRanges
from offerlake.frames import map_concurrently
from offerlake.operators import facts
from offerlake.operators.dictionaries import seeds
from offerlake.operators.specialisation import compare_spec_strategies
from offerlake.plans import gold, refresh, release
from offerlake.plans.dashboard import publish_dashboard
from offerlake.plans.dictionaries import extend_calendar, seed_members
from offerlake.plans.receive import import_external_loads
from offerlake.plans.silver import build_silver
from offerlake.portals import PORTALS
from offerlake.sources.dataset import Dataset
from offerlake.sources.stored_silver import StoredSilver
from offerlake.sources.warehouse import Warehouse


def daily_refresh(
    spark: SparkSession, data_dir: str, days: DateRanges = ALL_DATES
) -> DataFrame:
    """Process pending files and raw tables through to Gold and return a summary per date."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, data.raw())
    import_external_loads(
        warehouse, data.table("audit_file_log").where(days.contain("file_date"))
    )
    refresh.daily_refresh(warehouse, data.landing(), data.dimensions(), days)
    return refresh.get_refresh_summary(warehouse)


def build_gold(
    spark: SparkSession, data_dir: str, days: DateRanges = ALL_DATES
) -> DataFrame:
    """Write all eleven fact tables for dates passing the quality gate and return control totals."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    gold.build_gold(
        warehouse, data.silver("technologies", "salaries"), data.dimensions(), days
    )
    return gold.get_control_totals(warehouse)


def release_blocked_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine offers that fail the quality gate, publish the rest and compare control totals."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    silver = StoredSilver.flat(spark, f"{warehouse.root}/flat")
    quarantine = StoredSilver.flat(spark, f"{warehouse.root}/flat_quarantine")
    tables = silver.tables
    dimensions = data.dimensions()
    map_concurrently(
        spark, lambda name: tables[name].append(data.table(f"silver_{name}")), tables
    )
    gold.build_gold(warehouse, silver.read(), dimensions)

    join_keys = ["fact_name", "period_id"]
    before_df = gold.get_control_totals(warehouse).selectExpr(
        *join_keys, "total AS total_before"
    )
    release.release_blocked_dates(
        warehouse, dimensions, silver=silver, quarantine=quarantine
    )
    after_df = gold.get_control_totals(warehouse)
    count_cols = ["released_dates", "quarantined_offers"]
    return (
        after_df.join(before_df, join_keys, "left")
        .join(release.count_releases_per_period(warehouse), "period_id", "left")
        .select(*after_df.columns, "total_before", *count_cols)
        .fillna(0, ["total_before", *count_cols])
    )


def restore_quarantined_offers(
    spark: SparkSession, data_dir: str, currencies: tuple[str, ...] = ("EUR", "USD")
) -> DataFrame:
    """Return offer counts and fact totals per date after quarantine and after a partial restore.

    Both stages end with a full rebuild from the raw tables, which must not revert either change.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, data.raw())
    dimensions = data.dimensions()
    warehouse.audit.append(data.table("audit_file_log"))

    def rebuild_and_summarise(stage: str) -> DataFrame:
        build_silver(warehouse, portals=dimensions.known("portal", PORTALS))
        gold.build_gold(warehouse, warehouse.silver(), dimensions)
        quarantined_by_date = warehouse.quarantined_offers.read().groupBy("offer_date")
        summary_df = refresh.get_refresh_summary(warehouse)
        metric_cols = "offers", "quarantined_offers", *refresh.FACT_TOTALS
        return (
            summary_df.join(
                quarantined_by_date.agg(count("*").alias("quarantined_offers")),
                "offer_date",
                "full",
            )
            .selectExpr(f"'{stage}' AS stage", "offer_date", *metric_cols)
            .fillna(0)
        )

    rebuild_and_summarise("BLOCKED")
    release.release_blocked_dates(warehouse, dimensions)
    after_quarantine_df = rebuild_and_summarise("REBUILT")
    release.restore_offers(
        warehouse, dimensions, [("salaries", "currency", c) for c in currencies]
    )
    return after_quarantine_df.union(rebuild_and_summarise("RESTORED"))


def market_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly demand and salaries by dimension member name, with month-over-month changes."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    silver = data.silver("salaries")
    fact_names = ["month_offers", "month_salaries"]
    warehouse.members.append(data.table("dim_members"))
    extend_calendar(warehouse, silver.offers)
    gold.publish_facts(warehouse, silver, warehouse.dimensions(), names=fact_names)
    publish_dashboard(warehouse)
    return warehouse.dashboard.read()


def late_file_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly demand before and after restating it for late-arriving offers."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    silver = data.silver()
    dimensions = data.dimensions()
    monthly_fact = warehouse.facts["month_offers"]

    on_time_silver = silver.where(f"NOT ({facts.IS_LATE})")
    gold.publish_facts(warehouse, on_time_silver, dimensions, names=["year_offers"])
    before_df = monthly_fact.read().withColumnRenamed("total_offers", "offers_before")
    late_days = gold.restate_late_days(
        warehouse, silver, dimensions, names=["year_offers"]
    )
    after_df = monthly_fact.read().withColumnRenamed("total_offers", "offers_after")
    return (
        before_df.join(after_df, ["year", "month", *facts.DIMENSION_KEYS], "right")
        .fillna({"offers_before": 0})
        .withColumn(
            "restated", late_days.widened("month").contain("make_date(year, month, 1)")
        )
    )


def seed_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a copy of dim_members with missing portals, requirement types, levels and contracts."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    members_df = data.table("dim_members")
    warehouse.members.append(members_df)
    seed_members(warehouse, seeds(data.table("silver_offers")))
    return (
        warehouse.members.read()
        .join(
            members_df.selectExpr("member_id", "member_id AS existing_id"),
            "member_id",
            "left",
        )
        .select("dim_name", "member_name", "member_id", "existing_id")
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for the years covered by the offers plus the following year."""
    warehouse = Warehouse.temporary(spark)
    extend_calendar(warehouse, Dataset(spark, data_dir).table("silver_offers"))
    return warehouse.calendar.read()


def primary_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offer's primary specialisation under the priority and voting strategies."""
    data = Dataset(spark, data_dir)
    return compare_spec_strategies(data.table("silver_offers"), data.dimensions())


def offer_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge between offers and dimension members, for tracing facts back to offers."""
    data = Dataset(spark, data_dir)
    return facts.build_offer_member_bridge(
        data.silver("technologies"), data.dimensions()
    )


def monthly_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise hourly, daily, monthly and annual salaries to PLN per month."""
    data = Dataset(spark, data_dir)
    return facts.monthly_salaries(data.table("silver_salaries"), data.dimensions())


def day_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily offers by specialisation, level, work mode and contract."""
    return _build_and_read_fact(Dataset(spark, data_dir), "day_offers")


def day_offers_loc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily hybrid and office offers by city, specialisation, level, mode and contract."""
    return _build_and_read_fact(Dataset(spark, data_dir), "day_offers_loc")


def day_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily mentions of each technology by requirement type and specialisation."""
    return _build_and_read_fact(
        Dataset(spark, data_dir), "day_technologies", "technologies"
    )


def day_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily mentions of each benefit."""
    return _build_and_read_fact(Dataset(spark, data_dir), "day_benefits")


def day_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily median salary range by specialisation, level, work mode and contract."""
    return _build_and_read_fact(Dataset(spark, data_dir), "day_salaries", "salaries")


def month_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily offer counts by month."""
    return _build_and_read_fact(Dataset(spark, data_dir), "month_offers")


def month_offers_loc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily offer counts per city by month."""
    return _build_and_read_fact(Dataset(spark, data_dir), "month_offers_loc")


def month_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up salaries by month as the median of the daily medians."""
    return _build_and_read_fact(Dataset(spark, data_dir), "month_salaries", "salaries")


def year_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly offer counts by year."""
    return _build_and_read_fact(Dataset(spark, data_dir), "year_offers")


def year_offers_loc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly offer counts per city by year."""
    return _build_and_read_fact(Dataset(spark, data_dir), "year_offers_loc")


def year_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up salaries by year as the median of the monthly medians."""
    return _build_and_read_fact(Dataset(spark, data_dir), "year_salaries", "salaries")


def _build_and_read_fact(
    data: Dataset, fact_name: str, *child_tables: str
) -> DataFrame:
    warehouse = Warehouse.temporary(data.spark)
    gold.publish_facts(
        warehouse, data.silver(*child_tables), data.dimensions(), names=[fact_name]
    )
    return warehouse.facts[fact_name].read()

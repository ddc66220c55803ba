"""Queries on salaries, technologies, employers and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlake import schemas
from offerlake.analytics import forecast, market, pay, segments, technologies, vacancies
from offerlake.analytics.pay_model import estimate_pay
from offerlake.analytics.requirements import named_technologies
from offerlake.analytics.spec_model import infer_specs
from offerlake.plans.history import add_to_history
from offerlake.sources.dataset import Dataset
from offerlake.sources.scratch import scratch_path
from offerlake.sources.stored_table import StoredTable


def contract_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pay gap between B2B and employment contracts within the same offer."""
    return pay.contract_pay_gap(Dataset(spark, data_dir).silver("salaries"))


def repost_pay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers reposted under the same ID, with the elapsed time and salary change."""
    return pay.repost_pay_changes(Dataset(spark, data_dir).silver("salaries"))


def offer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dated versions of each delivered offer's title, employer and pay."""
    records_df = Dataset(spark, data_dir).table("landing_records")
    return (
        add_to_history(records_df, scratch_path(spark, "history"))
        .read()
        .drop("sightings")
    )


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salary outliers that suggest parsing errors not covered by any blocking check."""
    return pay.salary_outliers(Dataset(spark, data_dir).silver("salaries"))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quantiles by contract and period; fact tables only hold medians of medians."""
    return pay.pay_quantiles(Dataset(spark, data_dir).silver("salaries"))


def technology_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten technologies by demand per specialisation and month."""
    data = Dataset(spark, data_dir)
    return technologies.technology_ranking(
        data.silver("technologies"), data.dimensions()
    )


def technology_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary quartiles per technology and level."""
    data = Dataset(spark, data_dir)
    return technologies.technology_pay(
        data.silver("technologies", "salaries"), data.dimensions()
    )


def technology_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring technology pairs and compute their lift."""
    data = Dataset(spark, data_dir)
    return technologies.technology_pairs(data.silver("technologies"), data.dimensions())


def technology_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent technology itemsets of any size with a minimum support of 1% of offers."""
    data = Dataset(spark, data_dir)
    return technologies.technology_bundles(
        data.silver("technologies"), data.dimensions()
    )


def requirement_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract technologies from requirement text and flag those in the offer's technology list."""
    data = Dataset(spark, data_dir)
    return named_technologies(data.silver("technologies"), data.dimensions())


def approx_distinct_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employers per technology and period from stored monthly sketches."""
    data = Dataset(spark, data_dir)
    path = scratch_path(spark, "sketches")
    sketches = StoredTable(spark, path, schemas.EMPLOYER_SKETCHES, "month", "year")
    sketches.overwrite(
        technologies.build_employer_sketches(
            data.silver("technologies"), data.dimensions()
        )
    )
    return technologies.estimate_distinct_employers(sketches.read())


def city_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly offers, employers, salary disclosure and median salary per city."""
    data = Dataset(spark, data_dir)
    return market.city_market(data.silver("salaries"), data.dimensions())


def offer_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct offers for every subtotal of month, level, work mode and contract."""
    return market.offer_subtotals(Dataset(spark, data_dir).table("silver_offers"))


def top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most active employers per portal and month."""
    return market.top_employers(Dataset(spark, data_dir).silver("salaries"))


def rolling_mode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each work mode's share of a portal's offers over a trailing seven-day window."""
    return market.rolling_mode_share(Dataset(spark, data_dir).table("silver_offers"))


def vacancy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster offers for the same vacancy across portals, duplicates and reposts."""
    return vacancies.vacancy_clusters(Dataset(spark, data_dir).table("silver_offers"))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each portal's demand forecast against actuals, holding out the last two weeks."""
    return forecast.demand_forecast(Dataset(spark, data_dir).table("silver_offers"))


def salary_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each offer's salary with a model trained on offers that disclose one."""
    silver = Dataset(spark, data_dir).silver("technologies", "salaries")
    return estimate_pay(silver, scratch_path(spark, "pay-model"))


def specialization_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each offer's specialisation from its title and technologies."""
    data = Dataset(spark, data_dir)
    path = scratch_path(spark, "spec-model")
    return infer_specs(data.silver("technologies"), data.dimensions(), path)


def stack_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster offers into twelve segments by technology stack similarity."""
    data = Dataset(spark, data_dir)
    path = scratch_path(spark, "segments")
    return segments.stack_segments(data.silver("technologies"), data.dimensions(), path)

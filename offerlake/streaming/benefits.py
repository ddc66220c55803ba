"""Benefit demand over a sliding seven-day window, maintained from a stream of Silver offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, date_add, date_sub, explode, sequence

from offerlake import schemas
from offerlake.operators.dimensions import Dimensions
from offerlake.operators.silver import Silver
from offerlake.sources.scratch import materialize
from offerlake.sources.stored_table import StoredTable
from offerlake.streaming.runner import process_available_to_table

PERIOD_DAYS = 7
DEMAND_KEY = ["first_day", "last_day", "d_benefit_id"]


def benefit_demand(offers: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count offers per benefit over seven-day windows that slide by one day."""
    benefits_df = Silver(offers).dated().children("benefits")
    lookup_df = dimensions.spellings(benefits_df, "benefit_name", "benefit")
    # Pre-aggregate by day so that the explode replicates daily counts rather than offers.
    daily_counts_df = (
        benefits_df.join(lookup_df, "benefit_name")
        .groupBy("offer_date", "d_benefit_id")
        .agg(count_distinct("offer_id").alias("count"))
    )
    window_starts = sequence(date_sub("offer_date", PERIOD_DAYS - 1), "offer_date")
    return (
        daily_counts_df.withColumn("first_day", explode(window_starts))
        .withColumn("last_day", date_add("first_day", PERIOD_DAYS - 1))
        .groupBy(DEMAND_KEY)
        .agg(F.sum("count").alias("offers"))
    )


def maintain_benefit_demand(
    offers: DataFrame, dimensions: Dimensions, path: str
) -> StoredTable:
    """Update the demand counts at `path` from a stream of offers and return the table."""
    table = StoredTable(
        offers.sparkSession, path, schemas.BENEFIT_DEMAND, "first_day", "year"
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(benefit_demand(batch_df, dimensions))
        existing_df = table.read().join(new_df, DEMAND_KEY, "left_semi")
        merged_df = (
            existing_df.unionByName(new_df)
            .groupBy(DEMAND_KEY)
            .agg(F.sum("offers").alias("offers"))
        )
        table.merge(merged_df, keys=new_df.select(DEMAND_KEY), batch_id=batch_id)

    process_available_to_table(
        offers.select("offer_id", "offer_date", "benefits"), table, upsert
    )
    return table

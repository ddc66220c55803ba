"""Streaming queries that consume an input table and return the resulting sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlake.sources.dataset import Dataset
from offerlake.sources.scratch import scratch_path
from offerlake.sources.warehouse import Warehouse
from offerlake.streaming.benefits import maintain_benefit_demand
from offerlake.streaming.refresh import refresh_from_stream
from offerlake.streaming.sightings import (
    maintain_current_offers,
    maintain_listing_spells,
)
from offerlake.streaming.steps import maintain_step_ledger


def incremental_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pending files into an empty warehouse and return its monthly demand.

    The raw tables are provided without their audit rows, so they are only used for deduplication.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, dataset.raw())
    refresh_from_stream(warehouse, dataset, dataset.dimensions())
    return warehouse.facts["month_offers"].read()


def stream_step_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the run step ledger from a stream of start and end events."""
    events_df = Dataset(spark, data_dir).stream("run_events")
    return maintain_step_ledger(events_df, scratch_path(spark, "ledger")).read()


def stream_benefit_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed Silver offers per benefit over seven-day sliding windows."""
    dataset = Dataset(spark, data_dir)
    path = scratch_path(spark, "benefits")
    return maintain_benefit_demand(
        dataset.stream("silver_offers"), dataset.dimensions(), path
    ).read()


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each offer stayed listed from a stream of landing records."""
    records_df = Dataset(spark, data_dir).stream("landing_records")
    return maintain_listing_spells(records_df, scratch_path(spark, "spells")).read()


def stream_current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each offer from a stream of landing records."""
    records_df = Dataset(spark, data_dir).stream("landing_records")
    return (
        maintain_current_offers(records_df, scratch_path(spark, "current"))
        .read()
        .drop("file_name")
    )

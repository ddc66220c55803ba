"""Streaming summaries of landing records: each offer's listing spells and its latest version.

Both tables hold partial aggregates that can be merged in any order, so individual sightings are
not retained and a micro-batch neither reads nor rewrites the output of earlier batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, struct

from offerlake import schemas
from offerlake.operators.landing import sightings
from offerlake.sources.stored_table import StoredTable, SummaryTable
from offerlake.streaming.runner import process_available_to_table

OFFER_KEY = ["portal", "offer_id"]

# An offer that is not seen for longer than this is considered delisted.
MAX_GAP_DAYS = 7


def merge_spells(spells: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Merge each offer's listing spells that overlap or are at most `max_gap_days` apart.

    Spells (first_seen, last_seen, sightings) are first aggregated to one row per offer and
    start date.
    """
    daily_spells = spells.groupBy(*OFFER_KEY, "first_seen").agg(
        F.max("last_seen").alias("last_seen"), F.sum("sightings").alias("sightings")
    )
    offer_window = Window.partitionBy(OFFER_KEY).orderBy("first_seen")
    prev_last_seen = F.max("last_seen").over(
        offer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_spells.withColumn(
            "after_gap", datediff("first_seen", prev_last_seen) > max_gap_days
        )
        .withColumn("spell", count_if("after_gap").over(offer_window))
        .groupBy(*OFFER_KEY, "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            (datediff(F.max("last_seen"), F.min("first_seen")) + 1).alias(
                "days_listed"
            ),
            F.sum("sightings").alias("sightings"),
        )
        .drop("spell")
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Return one row per offer with its date range, total sightings and latest record's fields."""
    latest_record = F.max(struct("file_name", "record_id", "title", "employer"))
    merged = versions.groupBy(OFFER_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
        latest_record.alias("newest"),
    )
    return merged.select("*", "newest.*").drop("newest")


def maintain_listing_spells(records: DataFrame, path: str) -> StoredTable:
    """Update the listing spells table at `path` from a stream of records and return it."""
    return _merge_stream_into_table(records, path, schemas.LISTING_SPELLS, merge_spells)


def maintain_current_offers(records: DataFrame, path: str) -> StoredTable:
    """Update the current offers table at `path` from a stream of records and return it."""
    return _merge_stream_into_table(
        records, path, schemas.CURRENT_OFFERS, merge_versions
    )


def _merge_stream_into_table(
    records: DataFrame,
    path: str,
    schema: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> StoredTable:
    table = SummaryTable(records.sparkSession, path, schema, merge_fn)
    file_date = col("file_date")
    initial_summary = {
        "first_seen": file_date,
        "last_seen": file_date,
        "sightings": lit(1),
    }
    process_available_to_table(
        sightings(records).withColumns(initial_summary), table, table.upsert
    )
    return table

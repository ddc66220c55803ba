"""The dated history of each offer's title, employer and pay.

Bronze skips an offer for 30 days after storing it, and so misses its edits. This history is kept
from all delivered records instead. Each version lists its sightings, one per day at most, so a late
file can split or join versions without the earlier files being read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lead,
    sort_array,
    struct,
)

from offerlake import schemas
from offerlake.operators.landing import deliveries, pay_texts, sightings
from offerlake.sources.stored_table import StoredTable, SummaryTable

OFFER_KEY = ["portal", "offer_id"]


def add_to_history(records: DataFrame, path: str) -> StoredTable:
    """Upsert landing records into the history at `path`. Idempotent and order-independent."""
    table = SummaryTable(
        records.sparkSession, path, schemas.OFFER_VERSIONS, merge_histories
    )
    observations = sightings(deliveries(records).withColumn("pay_texts", pay_texts()))
    observation_struct = struct("file_date", "file_name", "record_id")
    table.upsert(observations.withColumn("sightings", array(observation_struct)))
    return table


def merge_histories(versions: DataFrame) -> DataFrame:
    """Recompute offer versions from their `sightings`, keeping the last observation per day.

    A new version starts whenever the content differs from the previous observed day, and is valid
    until the next version starts.
    """
    content = struct("title", "employer", "pay_texts").alias("content")
    latest_per_day = (
        versions.select(*OFFER_KEY, content, explode("sightings").alias("sighting"))
        .groupBy(*OFFER_KEY, "sighting.file_date")
        .agg(F.max(struct("sighting", "content")).alias("last"))
        .select(*OFFER_KEY, "file_date", "last.*")
    )
    date_window = Window.partitionBy(OFFER_KEY).orderBy("file_date")
    version_window = Window.partitionBy(OFFER_KEY).orderBy("version")
    return (
        latest_per_day.withColumn(
            "is_edit", ~col("content").eqNullSafe(lag("content").over(date_window))
        )
        .withColumn("version", count_if("is_edit").over(date_window))
        .groupBy(*OFFER_KEY, "version", "content")
        .agg(
            F.min("file_date").alias("valid_from"),
            count("*").alias("days_seen"),
            sort_array(collect_list("sighting")).alias("sightings"),
        )
        .select(
            "*", "content.*", lead("valid_from").over(version_window).alias("valid_to")
        )
    )

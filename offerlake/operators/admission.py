"""Decide which delivered records are loaded into Bronze.

Portals list the same offer day after day. An offer is stored when first seen and then deduplicated
for 30 days. Only a stored record starts the window, so an offer still listed is reloaded on day 31.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_set,
    concat,
    count,
    datediff,
    exists,
    explode,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from offerlake.days import DateRanges
from offerlake.operators.landing import with_header_fields
from offerlake.operators.sieve import apply_bloom_filter
from offerlake.portals import PORTALS, RawTables, union_portals
from offerlake.sources.scratch import materialize

DEDUP_WINDOW_DAYS = 30

ADMITTED = "ADMITTED"
REPEAT = "REPEAT"
UNDATED = "UNDATED"
ERROR = "ERROR"

# A record's position in an id bitmap: its bucket of 64 consecutive ids, and its bit in that bucket.
_ID_RANGE = "record_id >> 6"
_ID_BIT = "shiftleft(1L, int(record_id & 63))"


def get_stored_ids(raw: RawTables) -> DataFrame:
    """Return the portal, offer_id and load date (`stored_on`) of every raw row."""
    return union_portals(
        raw, lambda _: ["offer_id", to_date("loaded_at").alias("stored_on")]
    )


def get_dedup_history(raw: RawTables, file_dates: DateRanges) -> DataFrame:
    """Return the `get_stored_ids` rows within the deduplication window of the given file dates."""
    return get_stored_ids(raw).where(
        file_dates.padded(DEDUP_WINDOW_DAYS).contain("stored_on")
    )


def with_admission_keys(records: DataFrame) -> DataFrame:
    """Add the verdict inputs offer_id, is_object and is_undated. Requires a `portal` column."""
    dated_portals = [
        name for name, portal in PORTALS.items() if portal.needs_posting_date
    ]
    is_undated = col("portal").isin(dated_portals) & isnull("date_posted")
    headers = with_header_fields(
        records.withColumn("text", col("body"))
    ).withColumnRenamed("text", "body")
    return headers.select(
        *records.columns, "offer_id", "is_object", is_undated.alias("is_undated")
    )


def judge_records(
    files: DataFrame,
    records: DataFrame,
    history: DataFrame,
    window_days: int = DEDUP_WINDOW_DAYS,
) -> DataFrame:
    """Assign a verdict to every record, as if `files` were loaded sequentially in arrival order.

    The first matching verdict applies: ERROR if the file contains anything but JSON objects,
    UNDATED if the portal requires a posting date and the record has none, REPEAT if `history` or
    an earlier file stored the id within the window around the file's date, otherwise ADMITTED.
    Records within the same file are not deduplicated against each other.

    `files` comes from `select_latest_files` and `history` from `get_stored_ids`. The result has
    the columns of `files` plus record_id, offer_id and verdict.
    """
    headers = with_admission_keys(records.join(files, "file_name"))
    headers = materialize(headers.drop("body"))
    # Safe to collect: at most one file is selected per portal and day.
    malformed_files = (
        headers.where("NOT is_object").select("file_name").distinct().collect()
    )
    is_malformed = col("file_name").isin([file.file_name for file in malformed_files])

    candidates = headers.where(~is_malformed & ~col("is_undated"))
    admissions = _resolve_admissions(candidates, history, window_days).withColumn(
        "is_new", lit(True)
    )
    verdict = (
        when(is_malformed, ERROR)
        .when(col("is_undated"), UNDATED)
        .when(col("is_new"), ADMITTED)
        .otherwise(REPEAT)
    )
    return headers.join(admissions, ["file_name", "offer_id"], "left").select(
        *files.columns,
        "record_id",
        when(~is_malformed, col("offer_id")).alias("offer_id"),
        verdict.alias("verdict"),
    )


def filter_admitted_records(records: DataFrame, history: DataFrame) -> DataFrame:
    """Keep the records that `judge_records` would admit.

    `records` must come from readable files and already have their admission keys.
    """
    candidates = records.where("NOT is_undated")
    admissions = _resolve_admissions(candidates, history, DEDUP_WINDOW_DAYS)
    return candidates.join(admissions, ["file_name", "offer_id"], "left_semi")


def count_verdicts(verdicts: DataFrame) -> DataFrame:
    """Count the `records` per file and verdict."""
    group_cols = verdicts.drop("record_id", "offer_id").columns
    return verdicts.groupBy(group_cols).agg(count("*").alias("records"))


def filter_records_by_ids(
    records: DataFrame, ids: DataFrame, estimated_count: int
) -> DataFrame:
    """Keep the records whose file_id and record_id are in `ids` (about `estimated_count` rows).

    A file's ids are dense, so a bitmap stays broadcastable at far larger volumes than one row per
    record. Above the broadcast threshold, the join shuffles only the record bodies that pass a
    Bloom filter: most of a day's records are duplicates and are dropped before the shuffle.
    """
    bitmap = ids.groupBy("file_id", expr(f"{_ID_RANGE} AS id_range")).agg(
        expr(f"bit_or({_ID_BIT}) AS id_bits")
    )
    return (
        apply_bloom_filter(records, ids.select("file_id", "record_id"), estimated_count)
        .withColumn("id_range", expr(_ID_RANGE))
        .join(bitmap, ["file_id", "id_range"])
        .where(f"id_bits & {_ID_BIT} != 0")
        .select(records.columns)
    )


def _resolve_admissions(
    candidates: DataFrame, history: DataFrame, window_days: int
) -> DataFrame:
    """Return the (offer_id, file_name) pairs to store.

    Each decision depends on the previous ones, so an id's files are folded in arrival order.
    Regardless of its row count, an id has at most one file and one stored date per day, and
    partial aggregation reduces the sets to those before the shuffle.
    """
    deliveries = candidates.select(
        "portal",
        "offer_id",
        struct("arrived_at", "file_name", "file_date").alias("file"),
    )
    timelines = (
        deliveries.unionByName(history, allowMissingColumns=True)
        .groupBy("portal", "offer_id")
        .agg(
            sort_array(collect_set("file")).alias("files"),
            collect_set("stored_on").alias("stored_on"),
        )
    )

    def admit_if_new(acc: Column, file: Column) -> Column:
        stored_dates = concat("stored_on", acc["arrived_at"].cast("array<date>"))
        is_duplicate = exists(
            stored_dates,
            lambda day: F.abs(datediff(day, file["file_date"])) <= window_days,
        )
        return when(is_duplicate, acc).otherwise(array_append(acc, file))

    admitted_files = aggregate("files", F.slice("files", 1, 0), admit_if_new)
    return timelines.select(
        "offer_id", explode(admitted_files["file_name"]).alias("file_name")
    )

"""Landing zone operators: parse file names, select the files to load and parse their records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    desc,
    explode,
    expr,
    from_json,
    lit,
    nullif,
    regexp_extract,
    row_number,
    size,
    to_timestamp_ntz,
    try_to_date,
    when,
)

from offerlake.functions.json_text import (
    STRICT_JSON_OPTIONS,
    parse_json_object,
    decode_key_code,
    extract_key_codes,
)
from offerlake.functions.lists import with_pushdown_barrier, or_empty
from offerlake.portals import PORTALS, Portal
from offerlake.sources.scratch import materialize

# Delivery files are named PORTAL_YYYYMMDD_HHMMSS.json.
DELIVERY_NAME_PATTERN = rf"\A(?:{'|'.join(PORTALS)})_\d{{8}}_\d{{6}}\.json\z"

_HEADER_SCHEMA = (
    "struct<offer_id string, title string, employer string, date_posted string>"
)


@dataclass(frozen=True)
class Landing:
    """Landed `files` (file_name, arrived_at) and their `records` (record_id, file_name, body).

    Files may also have a `stamp`, which detects that a file was touched, and a `delivery_digest`
    content hash, which distinguishes a content change from a metadata-only change.
    """

    files: DataFrame
    records: DataFrame

    def as_if_punctual(self) -> Landing:
        """Return a copy with each delivery's `arrived_at` set to its file date.

        Deduplication depends on when an offer was stored, so use this to backfill historical
        files whose actual arrival times are unknown.
        """
        backdated = deliveries(self.files).withColumn(
            "arrived_at", to_timestamp_ntz("file_date")
        )
        return Landing(backdated.select(self.files.columns), self.records)


def with_file_name_parts(df: DataFrame) -> DataFrame:
    """Add `portal` and `file_date`, parsed from `file_name` on a best-effort basis."""
    prefix = nullif(regexp_extract("file_name", "^([a-z]+)_", 1), lit(""))
    date_str = regexp_extract("file_name", r"(\d{8})_\d{6}", 1)
    file_date = when(~date_str.startswith("0000"), try_to_date(date_str, "yyyyMMdd"))
    return df.withColumns(
        {"portal": coalesce(prefix, "file_name"), "file_date": file_date}
    )


def deliveries(df: DataFrame) -> DataFrame:
    """Filter to rows with a valid delivery `file_name`, adding `portal` and `file_date`."""
    parsed = with_file_name_parts(
        df.where(col("file_name").rlike(DELIVERY_NAME_PATTERN))
    )
    return parsed.where("file_date IS NOT NULL")


def select_latest_files(files: DataFrame) -> DataFrame:
    """Select the latest delivery by file name for each portal and day, even if it is empty."""
    window = Window.partitionBy("portal", "file_date").orderBy(desc("file_name"))
    ranked = deliveries(files).withColumn("rank", row_number().over(window))
    return ranked.where("rank = 1").drop("rank")


def file_manifest(landing: Landing) -> DataFrame:
    """List each landed file's portal, date, record count and whether it is selected for loading."""
    counts = landing.records.groupBy("file_name").count()
    selected = select_latest_files(landing.files).select(
        "file_name", lit(True).alias("selected")
    )
    return (
        with_file_name_parts(landing.files)
        .join(counts, "file_name", "left")
        .join(selected, "file_name", "left")
        .select(
            "file_name",
            "portal",
            "file_date",
            col("count").alias("records"),
            "selected",
        )
        .fillna({"records": 0, "selected": False})
    )


def with_header_fields(records: DataFrame) -> DataFrame:
    """Replace `body` with the offer's identifying fields, parsed according to its `portal`.

    Adds is_object, offer_id (empty if missing), title, employer and date_posted.
    """
    header_exprs = []
    for name, portal in PORTALS.items():
        keys = (
            portal.id_key,
            portal.staged["title"],
            portal.staged["company_name"],
            "date_posted",
        )
        schema = f"struct<{', '.join(f'{key} string' for key in keys)}>"
        header_exprs.append(
            when(
                col("portal") == name,
                parse_json_object("body", schema).cast(_HEADER_SCHEMA),
            )
        )
    return _with_parsed(records, coalesce(*header_exprs)).selectExpr(
        "* EXCEPT (parsed)",
        "parsed IS NOT NULL AS is_object",
        "coalesce(parsed.offer_id, '') AS offer_id",
        "parsed.title",
        "parsed.employer",
        "parsed.date_posted",
    )


def sightings(records: DataFrame) -> DataFrame:
    """Return parseable delivery records that have an offer id, whether or not they get loaded."""
    return (
        with_header_fields(deliveries(records))
        .where("offer_id != ''")
        .drop("is_object", "date_posted")
    )


def with_raw_columns(records: DataFrame, portal: Portal) -> DataFrame:
    """Replace `body` with offer_id and the portal's raw columns.

    A type mismatch in one field does not affect the others.
    """
    field_types = {portal.id_key: "string", **portal.json_fields}
    schema = ", ".join(f"{key} {data_type}" for key, data_type in field_types.items())
    parsed = _with_parsed(records, from_json("body", schema, STRICT_JSON_OPTIONS))
    columns = {"offer_id": coalesce(portal.id_key, lit("")), **portal.raw_columns()}
    flattened = parsed.selectExpr("* EXCEPT (parsed)", "parsed.*")
    return flattened.withColumns(columns).drop(portal.id_key)


def summarise_records(records: DataFrame) -> DataFrame:
    """Id, title, employer and number of pay entries of every readable record of a delivery."""
    pay_keys = sorted({portal.pay_key for portal in PORTALS.values()})
    parsed_pay = from_json(
        "body", ", ".join(f"{key} array<string>" for key in pay_keys)
    )
    pay_entries = coalesce(
        *(
            when(col("portal") == name, parsed_pay[portal.pay_key])
            for name, portal in PORTALS.items()
        )
    )
    headers = with_header_fields(
        deliveries(records).withColumn("salary_items", size(or_empty(pay_entries)))
    )
    return headers.where("is_object").select(
        "file_name",
        "portal",
        "file_date",
        "offer_id",
        "title",
        "employer",
        "salary_items",
    )


def pay_texts() -> Column:
    """Extract salary strings from `body` according to `portal`; null if there is no such array."""

    def extract_texts(portal: Portal) -> Column:
        data_type = portal.json_fields[portal.pay_key]
        entries = from_json(
            "body", f"{portal.pay_key} {data_type}", STRICT_JSON_OPTIONS
        )[portal.pay_key]
        return entries["salary"] if "struct" in data_type else entries

    return coalesce(
        *(when(col("portal") == name, extract_texts(p)) for name, p in PORTALS.items())
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Report the frequency and date range of each JSON key and value type per portal."""
    # Also count each object once under a null key to get the portal's total in the same pass.
    key_codes = array_append(extract_key_codes("body"), lit(None).cast("string"))
    counts = materialize(
        deliveries(records)
        .withColumn("code", explode(key_codes))
        .groupBy("portal", "file_date", "code")
        .count()
        .groupBy("portal", *decode_key_code("code"))
        .agg(
            F.sum("count").alias("records"),
            F.min("file_date").alias("first_date"),
            F.max("file_date").alias("last_date"),
        )
    )
    totals = counts.where("json_key IS NULL").selectExpr(
        "portal", "records AS portal_records"
    )
    return (
        counts.where("json_key IS NOT NULL")
        .join(totals, "portal")
        .withColumn("share", expr("records / portal_records"))
        .select(
            "portal",
            "json_key",
            "value_type",
            "records",
            "share",
            "first_date",
            "last_date",
        )
    )


def _with_parsed(records: DataFrame, parsed: Column) -> DataFrame:
    return records.withColumn("parsed", with_pushdown_barrier(parsed)).drop("body")

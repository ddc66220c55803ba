"""Read files delivered by the portals to ROOT/YYYYMMDD/PORTAL_YYYYMMDD_HHMMSS.json.

Each file is one JSON array of records. The records are kept as text, and the loader parses them
with their portal's schema.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    coalesce,
    col,
    concat_ws,
    date_format,
    endswith,
    lit,
    shiftrightunsigned,
    substring_index,
    when,
    xxhash64,
)

from offerlake.days import ALL_DATES, DateRanges
from offerlake.frames import create_local_df
from offerlake.functions.json_text import is_json_object
from offerlake.operators.landing import Landing, deliveries
from offerlake.sources.copying import copy_files
from offerlake.sources.folder import FileInfo, Folder, stream_options
from offerlake.sources.json_arrays import array_elements
from offerlake.sources.scratch import materialize

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_LISTING_SCHEMA = (
    "file_name string, path string, stamp string, arrived_at timestamp_ntz"
)
# Placeholder for unreadable content. It is not an object, so the loader audits the file as failed.
_UNREADABLE_BODY = "null"


@dataclass(frozen=True)
class JsonFolder:
    """A snapshot of a landing folder at read time.

    `files` has path, file_name, portal, file_date, `is_readable`, `delivery_digest` (content hash),
    `stamp` (file fingerprint) and arrived_at (modification time). `records` holds the landing
    records, with ids derived from the file name and the record's position in the file.
    """

    files: DataFrame
    records: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        root: str,
        date_ranges: DateRanges = ALL_DATES,
        known_files: Collection[tuple[str, str]] = (),
    ) -> JsonFolder:
        """Read the full content of each delivered file in the folders for the given dates.

        Files whose (name, stamp) pair is in `known_files` are skipped without being opened.
        """
        new_files = [
            file
            for name in Folder(spark, root).names()
            if re.fullmatch(r"\d{8}", name)
            and date_ranges.touches(f"{name[:4]}-{name[4:6]}-{name[6:]}")
            for file in Folder(spark, f"{root}/{name}").files()
            if (file.name, file.stamp) not in known_files
        ]
        files_df = _filter_delivery_files(spark, new_files)
        paths = {file.path for file in files_df.collect()}
        # Record ids increment from a hash of the file name; the shift leaves 2 ** 62 of headroom.
        base_id = shiftrightunsigned(xxhash64("file_name"), 2)
        records_df = array_elements(
            spark, [file for file in new_files if file.path in paths]
        ).select(
            (base_id + col("position")).alias("record_id"),
            "file_name",
            coalesce("body", lit(_UNREADABLE_BODY)).alias("body"),
        )
        file_summary_df = records_df.groupBy("file_name").agg(
            bool_and(is_json_object("body")).alias("is_readable"),
            bit_xor(xxhash64("record_id", "body")).alias("delivery_digest"),
        )
        files_df = files_df.join(file_summary_df, "file_name", "left")
        return cls(
            materialize(files_df.fillna({"is_readable": True, "delivery_digest": 0})),
            records_df,
        )

    def landing(self) -> Landing:
        """Return the snapshot as input for the loader, which rejects unreadable files entirely."""
        files_df = self.files.select(
            "file_name", "arrived_at", "delivery_digest", "stamp"
        )
        return Landing(files_df, self.records)

    def quarantined(self) -> DataFrame:
        """Return the files that are not valid JSON arrays of objects."""
        return self.files.where("NOT is_readable")

    def archive(self, root: str) -> None:
        """Copy readable files to ROOT/YYYY/MM/YYYYMMDD and the others to ROOT/quarantine/YYYYMMDD.

        This is idempotent. Source files are kept; cleanup is left to the landing folder's owner.
        """
        month_prefix = when(col("is_readable"), date_format("file_date", "yyyy/MM"))
        day = date_format("file_date", "yyyyMMdd")
        target_folder = concat_ws(
            "/", lit(root), month_prefix.otherwise("quarantine"), day
        )
        copy_files(
            self.files.sparkSession, self.files.select("path", target_folder).collect()
        )


def stream_deliveries(spark: SparkSession, root: str, batch_bytes: int) -> DataFrame:
    """Stream the file_name, portal and file_date of each delivered file as it arrives."""
    reader = spark.readStream.options(**stream_options(batch_bytes)).schema(
        _FILE_SCHEMA
    )
    files_df = reader.load(f"{root}/*", "binaryFile")
    return deliveries(
        files_df.select(substring_index("path", "/", -1).alias("file_name"))
    )


def _filter_delivery_files(spark: SparkSession, files: list[FileInfo]) -> DataFrame:
    """Keep validly named files in the folder matching their date, which ensures unique names.

    Spark's file sources skip zero-byte files, so the few files per day are listed on the driver.
    """
    listing = [(file.name, file.path, file.stamp, file.changed_at) for file in files]
    expected_suffix = concat_ws("/", date_format("file_date", "yyyyMMdd"), "file_name")
    return deliveries(create_local_df(spark, _LISTING_SCHEMA, listing)).where(
        endswith("path", expected_suffix)
    )

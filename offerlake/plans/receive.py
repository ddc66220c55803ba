"""Stage delivered files in the warehouse before deduplication and loading.

A record skipped as a duplicate may be needed later if the file that stored its offer is replaced.
All of a file's records are therefore retained as delivered in `received_records`, which loads read
from until `load.close_files` is called. The source file is not needed again.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from offerlake import schemas
from offerlake.days import ALL_DATES, DateRanges
from offerlake.frames import isin_ids, create_local_df, map_concurrently
from offerlake.operators.admission import with_admission_keys
from offerlake.operators.audit import get_accepted_loads, with_file_ids
from offerlake.operators.landing import Landing, deliveries
from offerlake.operators.normalise import get_accepted_rows
from offerlake.portals import RawTables, union_portals
from offerlake.sources.changed_dates import Change
from offerlake.sources.json_folder import JsonFolder
from offerlake.sources.run_log import RunLog
from offerlake.sources.warehouse import Warehouse


class ReceivedFile(NamedTuple):
    """A row of `received_files`, describing the latest content delivered under a file name.

    Once `is_closed` is set, its records are purged and their deduplication results are final.
    """

    file_id: int
    file_name: str
    portal: str
    file_date: date
    arrived_at: datetime
    delivery_digest: int
    records: int = 0
    stamp: str | None = None
    is_closed: bool = False

    @property
    def day(self) -> tuple[str, date]:
        """The (portal, date) key of this delivery."""
        return self.portal, self.file_date

    @property
    def turn(self) -> tuple[datetime, str]:
        """The sort key for processing order: arrival time, then file name."""
        return self.arrived_at, self.file_name


def receive_deliveries(
    warehouse: Warehouse,
    root: str,
    days: DateRanges = ALL_DATES,
    archive_root: str | None = None,
    log: RunLog | None = None,
) -> Landing:
    """Read a folder's new JSON files, record the unreadable ones, and optionally archive all files.

    Previously received files with unchanged size and modification time are not opened.
    """
    log = log or warehouse.start_run()
    with log.step("read_deliveries"):
        known_files = (
            warehouse.received_files.read(days).select("file_name", "stamp").collect()
        )
        folder = JsonFolder.read(
            warehouse.spark, root, days, set(map(tuple, known_files))
        )
        warehouse.quarantine.merge(
            folder.quarantined(), keys=folder.files.select("file_name")
        )
    if archive_root:
        with log.step("archive_deliveries"):
            folder.archive(archive_root)
    return folder.landing()


def store_deliveries(
    warehouse: Warehouse, landing: Landing, days: DateRanges, portals: Collection[str]
) -> list[ReceivedFile]:
    """Stage new files for the given portals and days, and return all the portals' received files.

    A file is registered after its records are stored. If it is superseded on arrival, only its
    metadata is kept. There are few files per portal and day, so they are compared on the driver.
    """
    portal_filter = col("portal").isin(*portals)
    existing = _collect_files_by_name(
        warehouse.received_files.read().where(portal_filter)
    )
    incoming = with_file_ids(deliveries(landing.files)).where(
        portal_filter & days.contain("file_date")
    )
    incoming = _collect_files_by_name(incoming)

    # Recount empty files, since they may have been registered before their records arrived.
    stored_counts = {file.file_id: file.records for file in existing.values()}
    names_to_count = [
        name for name, file in incoming.items() if not stored_counts.get(file.file_id)
    ]
    records = landing.records.where(col("file_name").isin(names_to_count))
    counts = (
        dict(records.groupBy("file_name").count().collect()) if names_to_count else {}
    )
    counted_files = (
        incoming[name]._replace(records=counts.get(name, 0)) for name in names_to_count
    )
    new_files = {
        file.file_name: file
        for file in counted_files
        if stored_counts.get(file.file_id) != file.records
    }
    stamp_updates = {
        name: existing[name]._replace(stamp=file.stamp)
        for name, file in incoming.items()
        if name not in new_files and file.stamp != existing[name].stamp
    }

    received = list((existing | new_files | stamp_updates).values())
    current_files = get_current_files(received).values()
    _store_records(
        warehouse,
        records,
        [f for f in current_files if f.records and f.file_name in new_files],
    )
    if upserts := new_files | stamp_updates:
        warehouse.received_files.replace_where(
            create_local_df(warehouse.spark, schemas.RECEIVED_FILES, upserts.values()),
            col("file_name").isin(list(upserts.keys() & existing)),
            DateRanges.of(
                file.file_date for name, file in upserts.items() if name in existing
            ),
        )
    return received


def get_current_files(
    files: Iterable[ReceivedFile],
) -> dict[tuple[str, date], ReceivedFile]:
    """Return the current file for each portal and day: the last by name, even if it is empty."""
    return {file.day: file for file in sorted(files, key=lambda file: file.file_name)}


def read_received_records(
    warehouse: Warehouse, files: Collection[ReceivedFile]
) -> DataFrame:
    """Read the files' received records, pushing date and file ID filters down to the scan."""
    records = warehouse.received_records.read(
        DateRanges.of(file.file_date for file in files)
    )
    return records.where(isin_ids("file_id", (file.file_id for file in files)))


def import_external_loads(
    warehouse: Warehouse, audit: DataFrame, raw: RawTables | None = None
) -> None:
    """Import loads from another system and queue their dates for the next refresh.

    `audit` describes the loads. Their rows come from `raw`, which is copied into Bronze, or else
    from `warehouse.earlier_raw`. Previously imported rows are replaced, so retries are safe.
    """
    if accepted := get_accepted_rows(
        raw or warehouse.earlier_raw, get_accepted_loads(audit)
    ):
        portal_dates = (
            union_portals(accepted, lambda _: ["offer_date"]).distinct().collect()
        )
        warehouse.changed_dates.note(
            Change(row.offer_date, row.portal) for row in portal_dates
        )

    def copy_to_bronze(portal: str) -> None:
        warehouse.bronze[portal].merge(
            raw[portal], raw[portal].select("source_file_id", "raw_id")
        )

    map_concurrently(warehouse.spark, copy_to_bronze, raw or ())
    warehouse.audit.merge(audit, keys=audit.select("file_id"))


def _collect_files_by_name(files: DataFrame) -> dict[str, ReceivedFile]:
    available_cols = [name for name in ReceivedFile._fields if name in files.columns]
    return {
        row.file_name: ReceivedFile(**row.asDict())
        for row in files.select(available_cols).collect()
    }


def _store_records(
    warehouse: Warehouse, records: DataFrame, files: list[ReceivedFile]
) -> None:
    """Write the files' records without collecting them, replacing any left by an interrupted run."""
    if files:
        file_metadata = create_local_df(warehouse.spark, schemas.RECEIVED_FILES, files)
        keyed_records = with_admission_keys(
            records.join(broadcast(file_metadata), "file_name")
        )
        days = DateRanges.of(file.file_date for file in files)
        warehouse.received_records.replace_where(
            keyed_records, isin_ids("file_id", (file.file_id for file in files)), days
        )

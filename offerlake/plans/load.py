"""Load received files into Bronze.

Bronze should match the result of loading all current files sequentially in arrival order. A load
diffs that target state against the stored rows, limited to the records the new files can affect,
and writes the changes. Daily loads, backfills, redeliveries and restarts all use this same step.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from offerlake import schemas
from offerlake.days import ALL_DATES, DateRanges
from offerlake.frames import isin_ids, create_local_df, map_concurrently, union_all
from offerlake.operators import admission
from offerlake.operators.admission import (
    DEDUP_WINDOW_DAYS,
    filter_admitted_records,
    filter_records_by_ids,
    get_dedup_history,
)
from offerlake.operators.audit import (
    ERROR,
    SUPERSEDED,
    build_audit_rows,
    get_native_loads,
)
from offerlake.operators.landing import Landing, select_latest_files, with_raw_columns
from offerlake.operators.runs import LOAD_PREFIX
from offerlake.plans.receive import (
    ReceivedFile,
    get_current_files,
    store_deliveries,
    read_received_records,
)
from offerlake.portals import PORTALS, union_portals
from offerlake.sources.changed_dates import Change
from offerlake.sources.run_log import RunLog
from offerlake.sources.scratch import materialize
from offerlake.sources.warehouse import Warehouse

RECORD_KEY = ["file_id", "record_id"]
OFFER_KEY = ["portal", "offer_id"]


class PortalLoadError(RuntimeError):
    """Raised when a portal's files cannot be stored. The other portals are still loaded."""


@dataclass(frozen=True)
class _Backlog:
    """The files a load must process, plus the `audit` rows of native loads keyed by file ID.

    `pending` files are current but not yet loaded. `replaced` files are the non-current files of
    days with a pending file or a load to supersede. `later` files are loaded, still open, and
    arrived after a pending or replaced file.
    """

    pending: list[ReceivedFile]
    replaced: list[ReceivedFile]
    later: list[ReceivedFile]
    audit: dict[int, Row]

    @staticmethod
    def of(warehouse: Warehouse, received: list[ReceivedFile]) -> _Backlog:
        audit = {
            load.file_id: load
            for load in get_native_loads(warehouse.audit.read()).collect()
        }
        current = get_current_files(received)
        current_ids = {file.file_id for file in current.values()}
        loaded = {
            file_id: _to_received_file(load)
            for file_id, load in audit.items()
            if load.status != SUPERSEDED
        }
        pending = [
            file
            for file in current.values()
            if file.records and file.file_id not in loaded
        ]
        affected_days = {file.day for file in pending}
        affected_days |= {
            file.day for file_id, file in loaded.items() if file_id not in current_ids
        } & current.keys()
        files = {file.file_id: file for file in received} | loaded
        replaced = [
            file
            for file_id, file in files.items()
            if file.day in affected_days and file_id not in current_ids
        ]

        latest_first = sorted(
            pending + replaced, key=lambda file: file.turn, reverse=True
        )
        first_arrival = {file.portal: file.turn for file in latest_first}
        open_ids = {file.file_id for file in current.values() if not file.is_closed}
        open_files = (
            loaded[file_id]
            for file_id in open_ids & loaded.keys()
            if audit[file_id].status != ERROR
        )
        later = [
            file
            for file in open_files
            if file.turn > first_arrival.get(file.portal, file.turn)
        ]
        return _Backlog(pending, replaced, later, audit)


@dataclass(frozen=True)
class _LoadResult:
    """Counts of a file's Bronze rows added, removed and remaining after a load."""

    added: int = 0
    removed: int = 0
    stored: int = 0


_LoadResults = dict[ReceivedFile, _LoadResult]


def load_files(
    warehouse: Warehouse,
    landing: Landing,
    days: DateRanges = ALL_DATES,
    portals: Collection[str] = tuple(PORTALS),
    log: RunLog | None = None,
) -> None:
    """Load new offers for the given portals and days into Bronze, and audit each file.

    A file is considered loaded once its audit row exists, and is skipped afterwards. The audit row
    is written last. Readers ignore Bronze rows without one, and the next load completes the work.
    An unreadable file stores no rows and marks its portal's step as failed.

    Each portal has one file per day. If a later file name or new content arrives for a loaded day,
    the earlier load is marked SUPERSEDED and its rows are deleted. Files that arrived after it are
    deduplicated again, with rows inserted or deleted as needed, so the result does not depend on
    how files are batched. Every date whose rows change is queued for the next refresh.
    """
    log = log or warehouse.start_run()
    with log.step("judge_records") as step:
        backlog = _Backlog.of(
            warehouse, store_deliveries(warehouse, landing, days, portals)
        )
        if not backlog.pending and not backlog.replaced:
            step.skip()
            return
        malformed_records = read_received_records(warehouse, backlog.pending).where(
            "NOT is_object"
        )
        unreadable_ids = {
            file_id
            for (file_id,) in malformed_records.select("file_id").distinct().collect()
        }
        changes = materialize(_compute_changes(warehouse, backlog, unreadable_ids))
        results = _compute_load_results(warehouse, backlog, changes)
        warehouse.changed_dates.note(
            Change(file.file_date, file.portal)
            for file, result in results.items()
            if result != _LoadResult() or file.file_id in backlog.audit
        )

    def load_portal(portal: str) -> None:
        portal_results = {
            file: result for file, result in results.items() if file.portal == portal
        }
        with log.step(f"{LOAD_PREFIX}{portal}") as step:
            if not portal_results:
                step.skip()
                return
            try:
                _apply_changes(warehouse, portal, portal_results, changes)
                _update_audit_log(warehouse, backlog, portal_results, unreadable_ids)
            except Exception as error:
                raise PortalLoadError(
                    f"could not load the files of {portal}"
                ) from error
            if unreadable_names := sorted(
                file.file_name
                for file in portal_results
                if file.file_id in unreadable_ids
            ):
                step.fail(f"set aside as unreadable: {', '.join(unreadable_names)}")

    map_concurrently(warehouse.spark, load_portal, portals)


def close_files(
    warehouse: Warehouse, days: DateRanges, log: RunLog | None = None
) -> None:
    """Purge the received records of the given days' files and finalize their deduplication results.

    Bronze and the audit log are unchanged, and the files are still recognized if delivered again.
    A closed day can still be redelivered, in which case open files are reprocessed as usual. Closed
    files are not: an offer that only they skipped as a duplicate of the replaced file is lost.

    Files required by an unfinished load stay open and fail the step. The rest are marked closed
    before their records are purged, so an interruption only wastes storage until the next call.
    """
    log = log or warehouse.start_run()
    with log.step("close_files") as step:
        files = warehouse.received_files
        records = warehouse.received_records
        backlog = _Backlog.of(
            warehouse, [ReceivedFile(*row) for row in files.read().collect()]
        )
        backlog_files = backlog.pending + backlog.replaced + backlog.later
        required_files = [
            file for file in backlog_files if days.touches(str(file.file_date))
        ]
        can_close = days.contain("file_date") & ~isin_ids(
            "file_id", (f.file_id for f in required_files)
        )

        should_close = can_close & expr("is_closed IS NOT TRUE")
        closed_files = (
            files.read(days).where(should_close).withColumn("is_closed", lit(True))
        )
        files.replace_where(closed_files, should_close, days)
        records.replace_where(records.read_folders([]), can_close, days)
        if names := sorted({file.file_name for file in required_files}):
            step.fail(f"left open for an unfinished load: {', '.join(names)}")


def read_loaded_records(warehouse: Warehouse, portal: str) -> DataFrame:
    """Return a portal's loaded Bronze records with their source file metadata."""
    loads = warehouse.audit.read().selectExpr(
        "file_id AS source_file_id", "file_name", "file_date"
    )
    rows = warehouse.bronze[portal].read().join(loads, "source_file_id")
    lineage_cols = (
        "raw_id AS record_id",
        "file_name",
        "file_date",
        "loaded_at",
        "offer_id",
    )
    return rows.selectExpr(*lineage_cols, *PORTALS[portal].fields)


def read_record_verdicts(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Return the `verdict` and `bronze_rows` count for each landing record from a received file.

    Reads stored state without rerunning deduplication. Records of a replaced file are SUPERSEDED.
    Skip reasons are not retained for closed files, so all their skipped records count as duplicates.
    """
    files = warehouse.received_files.read()
    current_files = select_latest_files(files).selectExpr(
        "file_id", "true AS is_current"
    )
    bronze = {name: table.read() for name, table in warehouse.bronze.items()}
    row_counts = (
        _to_record_keys(bronze).groupBy(RECORD_KEY).agg(count("*").alias("bronze_rows"))
    )
    verdict = (
        when(isnull("is_current"), SUPERSEDED)
        .when(col("status") == ERROR, admission.ERROR)
        .when(col("is_undated"), admission.UNDATED)
        .when(col("bronze_rows") > 0, admission.ADMITTED)
        .when(isnotnull("status"), admission.REPEAT)
    )
    return (
        records.select("record_id", "file_name")
        .join(files.join(current_files, "file_id", "left"), "file_name")
        .join(warehouse.audit.read().select("file_id", "status"), "file_id", "left")
        .join(
            warehouse.received_records.read().select(*RECORD_KEY, "is_undated"),
            RECORD_KEY,
            "left",
        )
        .join(row_counts, RECORD_KEY, "left")
        .withColumns({"verdict": verdict, "bronze_rows": zeroifnull("bronze_rows")})
        .select(
            "record_id", "file_name", "portal", "file_date", "verdict", "bronze_rows"
        )
    )


def _to_received_file(load: Row) -> ReceivedFile:
    file_fields = (
        load.file_id,
        load.file_name,
        load.portal,
        load.file_date,
        load.loaded_at,
    )
    return ReceivedFile(*file_fields, load.delivery_digest, load.records_total)


def _to_record_keys(bronze: dict[str, DataFrame]) -> DataFrame:
    keys = union_portals(bronze, lambda _: ["offer_id", "source_file_id", "raw_id"])
    return keys.toDF(*OFFER_KEY, *RECORD_KEY)


def _read_bronze_keys(warehouse: Warehouse, files: list[ReceivedFile]) -> DataFrame:
    """Return the keys of the files' Bronze rows, including unaudited rows."""
    days = DateRanges.of(file.arrived_at.date() for file in files)
    bronze = {portal: table.read(days) for portal, table in warehouse.bronze.items()}
    return _to_record_keys(bronze).where(
        isin_ids("file_id", (file.file_id for file in files))
    )


def _compute_changes(
    warehouse: Warehouse, backlog: _Backlog, unreadable_ids: set[int]
) -> DataFrame:
    """Return the keys of the Bronze records to insert (`sign` = 1) and delete (`sign` = -1)."""
    readable_files = [
        file for file in backlog.pending if file.file_id not in unreadable_ids
    ]
    changed_files = backlog.pending + backlog.replaced
    candidates = read_received_records(warehouse, readable_files)
    existing = _read_bronze_keys(warehouse, changed_files)
    if backlog.later:
        # Deduplication is per offer, so only later records with a matching key can be affected.
        # Closed files retain only their Bronze keys, but only those could have caused a duplicate.
        keys = (
            read_received_records(warehouse, changed_files)
            .select(OFFER_KEY)
            .union(existing.select(OFFER_KEY))
        )
        keys = materialize(keys.distinct())
        candidates = candidates.unionByName(
            read_received_records(warehouse, backlog.later).join(
                keys, OFFER_KEY, "semi"
            )
        )
        existing = existing.unionByName(
            _read_bronze_keys(warehouse, backlog.later).join(keys, OFFER_KEY, "semi")
        )

    days = DateRanges.of(file.file_date for file in readable_files + backlog.later)
    in_backlog = isin_ids(
        "source_file_id", (file.file_id for file in changed_files + backlog.later)
    )
    raw = warehouse.raw(
        {file.portal for file in changed_files}, days.padded(DEDUP_WINDOW_DAYS)
    )
    history = get_dedup_history(
        {portal: df.where(~in_backlog) for portal, df in raw.items()}, days
    )
    signed_dfs = ((filter_admitted_records(candidates, history), 1), (existing, -1))
    return (
        union_all(
            df.select(*RECORD_KEY, lit(sign).alias("sign")) for df, sign in signed_dfs
        )
        .groupBy(RECORD_KEY)
        .agg(F.sum("sign").alias("sign"))
        .where("sign != 0")
    )


def _compute_load_results(
    warehouse: Warehouse, backlog: _Backlog, changes: DataFrame
) -> _LoadResults:
    """Return the load result for each file whose Bronze rows or audit row must be written."""
    existing = _read_bronze_keys(warehouse, backlog.pending + backlog.later).selectExpr(
        *RECORD_KEY, "0 AS sign"
    )
    count_exprs = (count_if(col("sign") == sign) for sign in (1, -1, 0))
    count_rows = changes.union(existing).groupBy("file_id").agg(*count_exprs).collect()
    counts_by_file = {file_id: counts for file_id, *counts in count_rows}

    def get_result(file: ReceivedFile) -> _LoadResult:
        added, removed, previous_count = counts_by_file.get(file.file_id, (0, 0, 0))
        return _LoadResult(added, removed, max(previous_count + added - removed, 0))

    def needs_update(file: ReceivedFile) -> bool:
        return get_result(file) != _LoadResult(
            stored=backlog.audit[file.file_id].records_inserted
        )

    files = [*backlog.pending, *backlog.replaced, *filter(needs_update, backlog.later)]
    return {file: get_result(file) for file in files}


def _apply_changes(
    warehouse: Warehouse, portal: str, results: _LoadResults, changes: DataFrame
) -> None:
    """Apply a portal's inserts and deletes to its Bronze table in a single write."""
    table = warehouse.bronze[portal]
    changes = changes.where(isin_ids("file_id", (file.file_id for file in results)))
    lineage_cols = {
        "record_id": "raw_id",
        "file_id": "source_file_id",
        "arrived_at": "loaded_at",
    }
    files_with_inserts = [file for file, result in results.items() if result.added]
    records = read_received_records(warehouse, files_with_inserts).select(
        *lineage_cols, "body"
    )
    insert_count = sum(result.added for result in results.values())
    inserts = filter_records_by_ids(
        records, changes.where("sign = 1"), insert_count
    ).withColumnsRenamed(lineage_cols)
    bronze_rows = with_raw_columns(inserts, PORTALS[portal])
    if files_with_deletes := [
        file for file, result in results.items() if result.removed
    ]:
        delete_keys = (
            changes.where("sign = -1")
            .select(RECORD_KEY)
            .withColumnsRenamed(lineage_cols)
        )
        table.merge(
            bronze_rows,
            delete_keys,
            DateRanges.of(file.arrived_at.date() for file in files_with_deletes),
        )
    elif files_with_inserts:
        table.append(bronze_rows)


def _update_audit_log(
    warehouse: Warehouse,
    backlog: _Backlog,
    results: _LoadResults,
    unreadable_ids: set[int],
) -> None:
    """Upsert audit rows for current files and mark replaced ones SUPERSEDED in a single write."""
    verdict_counts, superseded = [], []
    for file, result in results.items():
        if file not in backlog.replaced:
            skip_reason = (
                admission.ERROR if file.file_id in unreadable_ids else admission.REPEAT
            )
            verdict_counts.append(
                (*file._replace(records=result.stored), admission.ADMITTED)
            )
            verdict_counts.append(
                (*file._replace(records=file.records - result.stored), skip_reason)
            )
        elif file.file_id in backlog.audit:
            superseded.append(
                backlog.audit[file.file_id].asDict() | {"status": SUPERSEDED}
            )
    verdict_counts = create_local_df(
        warehouse.spark, f"{schemas.RECEIVED_FILES}, verdict string", verdict_counts
    )
    superseded = create_local_df(warehouse.spark, schemas.STORED_AUDIT, superseded)
    audited_files = [file for file in results if file.file_id in backlog.audit]
    warehouse.audit.replace_where(
        build_audit_rows(verdict_counts).unionByName(superseded),
        isin_ids("file_id", (file.file_id for file in audited_files)),
        DateRanges.of(file.file_date for file in audited_files),
    )

"""Tests that incremental loads store the same data as a single full load of the same files."""

import random

import pytest

from offerlake.days import ALL_DATES, DateRanges
from offerlake.plans.load import (
    PortalLoadError,
    close_files,
    load_files,
    read_loaded_records,
)
from offerlake.plans.refresh import daily_refresh
from offerlake.sources.changed_dates import Change
from tests.builders import Delivery, day, make_nofluff_record
from tests.support import SimulatedCrash, crash_at_commit, rows, get_table_versions

AUDIT_COLUMNS = "file_name", "records_total", "records_inserted", "status"


def make_delivery(offset, ids, **options):
    """Build a delivery with one record per character in `ids`; "?" produces a corrupt record."""
    bodies = ["{" if key == "?" else make_nofluff_record(key) for key in ids]
    return Delivery("nofluff", offset, bodies, **options)


def simulate_sequential_load(deliveries):
    """Return the Bronze and audit rows from loading each day's latest file in arrival order."""
    latest_by_day = {
        file.on: file for file in sorted(deliveries, key=lambda file: file.name)
    }
    bronze_rows, audit_rows = [], []
    for file in sorted(
        latest_by_day.values(), key=lambda file: (file.listing["arrived_at"], file.name)
    ):
        recent_ids = {
            key
            for _, key, load_date in bronze_rows
            if abs((load_date - day(file.on)).days) <= 30
        }
        ids = [] if "{" in file.bodies else [body["id"] for body in file.bodies]
        new_ids = [key for key in ids if key not in recent_ids]
        bronze_rows += [
            (file.name, key, file.listing["arrived_at"].date()) for key in new_ids
        ]
        if file.bodies:
            status = "SUCCESS" if new_ids else "SUCCESS_EMPTY" if ids else "ERROR"
            audit_rows.append((file.name, len(file.bodies), len(new_ids), status))
    return sorted(row[:2] for row in bronze_rows), sorted(audit_rows)


def read_bronze_and_audit_rows(warehouse):
    bronze_rows = rows(
        read_loaded_records(warehouse, "nofluff"), "file_name", "offer_id"
    )
    assert warehouse.bronze["nofluff"].read().count() == len(bronze_rows)
    return bronze_rows, rows(
        warehouse.audit.read().where("status != 'SUPERSEDED'"), *AUDIT_COLUMNS
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_out_of_order_batches_with_crashes_match_full_load(build, warehouse, seed):
    rng = random.Random(seed)
    files = [
        make_delivery(
            offset, ids, arrives=offset + rng.choice([0, 0, 3, 40]), time=f"{hour}0000"
        )
        for offset in range(0, 130, 9)
        for hour in rng.sample(range(10, 20), rng.randint(1, 3))
        for ids in [rng.choices("abcdef" * 4 + "?", k=rng.randrange(7))]
    ]
    rng.shuffle(files)
    delivered = []
    for batch, crash_table in enumerate(
        [None, "audit_file_log", "raw_offers_nofluff", None]
    ):
        rows_before, landing = simulate_sequential_load(delivered)[0], build.landing(
            *files[batch::4]
        )
        delivered += files[batch::4]
        if crash_table:
            with pytest.raises(PortalLoadError), crash_at_commit(crash_table):
                load_files(warehouse, landing)
            landing = build.landing()
        load_files(warehouse, landing)

        assert read_bronze_and_audit_rows(warehouse) == simulate_sequential_load(
            delivered
        )
        changed_files = {
            name
            for name, _ in set(rows_before)
            ^ set(simulate_sequential_load(delivered)[0])
        }
        recorded_changes = warehouse.changed_dates.changes()
        assert recorded_changes >= {
            Change(day(file.on), "nofluff")
            for file in files
            if file.name in changed_files
        }
        warehouse.changed_dates.clear(recorded_changes)

    versions = get_table_versions(warehouse)
    load_files(warehouse, build.landing(*files))
    assert get_table_versions(warehouse) == versions


def test_corrected_file_cascades_dedup_changes_to_gold(build, dimensions, warehouse):
    def refresh_and_get_dates(*files):
        daily_refresh(warehouse, build.landing(*files), dimensions)
        return [
            key % 10_000
            for (key,) in rows(warehouse.facts["day_offers"].read(), "d_date_id")
        ]

    recurring_files = [make_delivery(offset, "a") for offset in (0, 20, 31, 51, 62)]
    assert refresh_and_get_dates(*recurring_files, make_delivery(100, "b")) == [
        101,
        201,
        304,
        411,
    ]
    assert refresh_and_get_dates(make_delivery(0, "z", arrives=101)) == [
        101,
        121,
        221,
        411,
    ]
    assert rows(warehouse.offers.read(), "offer_date", "source_offer_id")[:2] == [
        (day(0), "z"),
        (day(20), "a"),
    ]
    assert not any(
        folder.endswith("2026-04") for folder in warehouse.offers.unused_folders()
    )


def test_closed_files_keep_their_rows_while_open_files_are_reprocessed(
    build, warehouse
):
    def get_retained_dates():
        return [
            date for (date,) in rows(warehouse.received_records.read(), "file_date")
        ]

    files = [make_delivery(0, "ab"), make_delivery(1, "abc"), make_delivery(2, "acd")]
    load_files(warehouse, build.landing(*files))
    with pytest.raises(SimulatedCrash), crash_at_commit("received_records"):
        close_files(warehouse, DateRanges.between(last=day(1)))
    close_files(warehouse, DateRanges.between(last=day(1)))
    assert get_retained_dates() == [day(2)] * 3 and read_bronze_and_audit_rows(
        warehouse
    ) == simulate_sequential_load(files)

    versions = get_table_versions(warehouse)
    load_files(warehouse, build.landing(*files))
    assert get_table_versions(warehouse) == versions

    corrected = make_delivery(0, "cz", arrives=3, time="190000")
    log = warehouse.start_run()
    with pytest.raises(PortalLoadError), crash_at_commit("audit_file_log"):
        load_files(warehouse, build.landing(corrected))
    close_files(warehouse, ALL_DATES, log)
    assert (
        log.failed_steps == ["close_files"]
        and get_retained_dates() == [day(0)] * 2 + [day(2)] * 3
    )

    load_files(warehouse, build.landing())
    # The second day's file is closed and not reprocessed, so its deduplicated "b" is not restored.
    bronze_rows, audit_rows = read_bronze_and_audit_rows(warehouse)
    assert (
        bronze_rows
        == simulate_sequential_load([corrected, make_delivery(1, "c"), files[2]])[0]
    )
    assert [row[1:3] for row in audit_rows] == [(2, 1), (3, 1), (3, 2)]

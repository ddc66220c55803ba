import pytest

from offerlake.days import DateRanges
from offerlake.plans.load import PortalLoadError, load_files, read_loaded_records
from offerlake.plans.silver import build_silver
from offerlake.sources.warehouse import Warehouse
from tests.builders import Delivery, day
from tests.support import crash_at_commit, rows

AUDIT_COLUMNS = (
    "records_total",
    "records_inserted",
    "records_skipped",
    "records_errors",
    "status",
)
DELIVERIES = [
    Delivery("nofluff", 0, [{"id": "a"}, {"id": "a"}, {"id": "b"}]),
    Delivery("nofluff", 1, []),
    Delivery("nofluff", 2, [{"id": "c"}, "null"]),
    Delivery("nofluff", 30, [{"id": "a"}]),
    Delivery("nofluff", 31, [{"id": "a"}, {"id": "c"}]),
    Delivery("protocol", 0, [{"id": "a"}]),
]
EXPECTED_BRONZE_ROWS = [
    (day(0), "a"),
    (day(0), "a"),
    (day(0), "b"),
    (day(31), "a"),
    (day(31), "c"),
]


def stored(warehouse):
    return rows(read_loaded_records(warehouse, "nofluff"), "file_date", "offer_id")


def test_each_non_empty_file_is_loaded_and_audited_once(build, warehouse):
    for failed_steps in (["load_nofluff"], []):
        log = warehouse.start_run()
        load_files(warehouse, build.landing(*DELIVERIES), portals=["nofluff"], log=log)
        assert log.failed_steps == failed_steps
    assert stored(warehouse) == EXPECTED_BRONZE_ROWS
    assert warehouse.bronze["protocol"].read().isEmpty()
    assert rows(warehouse.audit.read(), "file_date", *AUDIT_COLUMNS) == [
        (day(0), 3, 3, 0, 0, "SUCCESS"),
        (day(2), 2, 0, 0, 2, "ERROR"),
        (day(30), 1, 0, 1, 0, "SUCCESS_EMPTY"),
        (day(31), 2, 2, 0, 0, "SUCCESS"),
    ]


def test_incremental_load_matches_full_load(build, warehouse):
    for days in (DateRanges.between(last=day(2)), DateRanges.between(day(3))):
        load_files(warehouse, build.landing(*DELIVERIES), days, ["nofluff"])
    assert stored(warehouse) == EXPECTED_BRONZE_ROWS


def test_deduplicates_against_existing_raw_tables(spark, build, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), build.raw("nofluff", {"offer_id": "a"}))
    load_files(warehouse, build.landing(*DELIVERIES), portals=["nofluff"])
    assert stored(warehouse) == EXPECTED_BRONZE_ROWS[2:]


def test_unaudited_rows_are_invisible_and_replaced_on_restart(build, warehouse):
    landing = build.landing(*DELIVERIES)
    with pytest.raises(PortalLoadError), crash_at_commit("audit_file_log"):
        load_files(warehouse, landing, portals=["nofluff"])
    assert warehouse.bronze["nofluff"].read().count() == len(EXPECTED_BRONZE_ROWS)
    assert warehouse.raw(["nofluff"])["nofluff"].isEmpty()

    load_files(warehouse, landing, portals=["nofluff"])
    assert stored(warehouse) == EXPECTED_BRONZE_ROWS
    assert warehouse.bronze["nofluff"].read().count() == len(EXPECTED_BRONZE_ROWS)


def test_stored_offer_id_matches_dedup_key(build, warehouse):
    bodies = [{"benefits": "no list", "ID": 7}, {"ID": "8"}, {"ID": None}, {"id": 9}]
    for offset in (0, 1):
        load_files(warehouse, build.landing(Delivery("pracuj", offset, bodies)))
    actual = rows(read_loaded_records(warehouse, "pracuj"), "file_date", "offer_id")
    assert actual == [(day(0), offer_id) for offer_id in ("", "", "7", "8")]


def test_record_that_closes_enclosing_array_fails_file(build, warehouse):
    # Deliberately malformed JSON.
    load_files(
        warehouse, build.landing(Delivery("nofluff", 0, ['{"id":"a"},{"id":"b"}]']))
    )
    assert (
        rows(warehouse.audit.read(), "status") == [("ERROR",)]
        and stored(warehouse) == []
    )


def test_later_file_supersedes_earlier_file_for_same_date(build, warehouse):
    first = Delivery("nofluff", 0, [{"id": "1"}, {"id": "2"}])
    second = Delivery("nofluff", 0, [{"id": "2"}, {"id": "3"}], time="190000")
    load_files(warehouse, build.landing(first))
    build_silver(warehouse)
    with pytest.raises(PortalLoadError), crash_at_commit("audit_file_log"):
        load_files(warehouse, build.landing(first, second))
    for landing in (build.landing(first, second), build.landing(first)):
        load_files(warehouse, landing)
    build_silver(warehouse)

    assert stored(warehouse) == [(day(0), "2"), (day(0), "3")]
    assert rows(warehouse.offers.read(), "source_offer_id") == [("2",), ("3",)]
    audit_rows = rows(warehouse.audit.read(), "file_name", "status")
    assert audit_rows == [(first.name, "SUPERSEDED"), (second.name, "SUCCESS")]

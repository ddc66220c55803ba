import pytest
from pyspark.sql.functions import lit, raise_error

from offerlake.operators.landing import Landing
from offerlake.operators.runs import build_step_ledger
from offerlake.plans.receive import import_external_loads
from offerlake.plans.refresh import (
    daily_refresh,
    refresh_changed_dates,
    get_refresh_summary,
)
from offerlake.plans.silver import build_silver, rebuild_changes
from offerlake.sources.changed_dates import Change
from tests.builders import Delivery, day, make_evening_timestamp, make_nofluff_record
from tests.support import SimulatedCrash, crash_at_commit, rows, get_table_versions


def test_daily_refresh_isolates_failures_and_recovers(build, dimensions, warehouse):
    eur_record = make_nofluff_record("b", salary_info=["5 000 EUR (B2B) miesięcznie"])
    landing = build.landing(
        Delivery("nofluff", 0, [make_nofluff_record("a")]),
        Delivery("nofluff", 1, [make_nofluff_record("a"), eur_record]),
        Delivery("protocol", 0, [{"id": "c", "offer_benefits": ["Healthcare"]}]),
    )
    with pytest.raises(SimulatedCrash), crash_at_commit("protocol"), crash_at_commit(
        "day_salaries"
    ):
        daily_refresh(warehouse, landing, dimensions)

    steps = dict(rows(build_step_ledger(warehouse.run_events()), "step_name", "status"))
    assert {name for name, status in steps.items() if status == "ERROR"} == {
        "scrape_pracuj",
        "scrape_joinit",
        "load_protocol",
        "test_silver",
        "day_salaries",
    }
    assert steps["load_pracuj"] == "SKIPPED" and steps["year_offers"] == "SUCCESS"
    blocked_row = (day(1), 1, False, 0, 0, 0, 0, 0)
    assert rows(get_refresh_summary(warehouse)) == [
        (day(0), 1, True, 1, 1, 1, 1, 0),
        blocked_row,
    ]

    assert daily_refresh(warehouse, landing, dimensions) == {
        day(0): True,
        day(1): False,
    }
    assert rows(get_refresh_summary(warehouse)) == [
        (day(0), 2, True, 1, 1, 1, 2, 1),
        blocked_row,
    ]
    assert rows(warehouse.audit.read(), "is_processed_to_silver") == [(True,)] * 3
    yearly_salaries = warehouse.facts["year_salaries"].read()
    assert rows(yearly_salaries, "salary_min_median", "salary_max_median") == [
        (10_000, 14_000)
    ]

    versions = get_table_versions(warehouse, "Bronze", "Silver", "Gold")
    unreadable_df = landing.records.withColumn(
        "body", raise_error(lit("a body was read"))
    )
    assert (
        daily_refresh(warehouse, Landing(landing.files, unreadable_df), dimensions)
        == {}
    )
    assert get_table_versions(warehouse, "Bronze", "Silver", "Gold") == versions


def test_incremental_refresh_builds_only_changed_dates(build, dimensions, warehouse):
    def import_load(file_id, offset, status="SUCCESS", **values):
        load = {
            "file_id": file_id,
            "portal": "nofluff",
            "file_date": day(offset),
            "status": status,
        }
        record = make_nofluff_record(
            "a", raw_id=file_id, source_file_id=file_id, **values
        )
        import_external_loads(
            warehouse, build.audit(load), build.raw("nofluff", record)
        )

    import_load(1, 0)
    import_load(2, 31)
    assert refresh_changed_dates(warehouse, dimensions) == {day(0): True, day(31): True}
    import_load(3, 31, salary_info=["5 000 EUR"])
    import_load(4, 0, "ERROR")
    with pytest.raises(SimulatedCrash), crash_at_commit("year_offers"):
        refresh_changed_dates(warehouse, dimensions)
    assert refresh_changed_dates(warehouse, dimensions) == {day(31): False}

    assert rows(warehouse.facts["year_offers"].read(), "total_offers") == [(1,)]
    assert rows(warehouse.daily_runs.read(), "run_date", "offers", "status") == [
        (day(0), 1, "PARTIAL_SUCCESS"),
        (day(31), None, "ERROR"),
        (day(31), 1, "PARTIAL_SUCCESS"),
        (day(31), 2, "ERROR"),
    ]
    for table in (warehouse.offers, *warehouse.facts.values()):
        assert not any(folder.endswith("2026-01") for folder in table.unused_folders())
    versions = get_table_versions(warehouse)
    assert (
        refresh_changed_dates(warehouse, dimensions) == {}
        and get_table_versions(warehouse) == versions
    )


def test_change_rebuilds_only_affected_portal_and_date(build, warehouse):
    for portal, ids in (("nofluff", (1, 2)), ("protocol", (3, 4))):
        loads = (
            {"file_id": n, "portal": portal, "file_date": day(i)}
            for i, n in enumerate(ids)
        )
        warehouse.audit.append(build.audit(*loads))
        warehouse.earlier_raw |= build.raw(
            portal, *({"source_file_id": n} for n in ids)
        )
    build_silver(warehouse, now=make_evening_timestamp(1))
    rebuild_changes(
        warehouse,
        [Change(day(0), "nofluff"), Change(day(1), "protocol")],
        make_evening_timestamp(9),
    )

    created_at = dict(rows(warehouse.offers.read(), "bronze_file_id", "created_at"))
    assert created_at == {
        1: make_evening_timestamp(9),
        2: make_evening_timestamp(1),
        3: make_evening_timestamp(1),
        4: make_evening_timestamp(9),
    }
    assert warehouse.offers.read().count() == 4

from functools import partial

import pytest

from offerlake.days import DateRanges
from offerlake.operators.runs import get_latest_attempts
from offerlake.plans.refresh import daily_refresh
from offerlake.plans.runs import DailyRunTracker, recorded_run
from tests.builders import Delivery, day, make_nofluff_record
from tests.support import SimulatedCrash, crash_at_commit, rows

RUN_STATUS_COLUMNS = (
    "run_date",
    "missing_sources",
    "failed_loads",
    "offers",
    "gate_passed",
    "status",
)

refresh_without_publishing = partial(daily_refresh, publish=False)


def test_records_status_per_date_and_retains_crashed_attempts(
    build, dimensions, warehouse
):
    landing = build.landing(
        *(Delivery(portal, 0, []) for portal in ("pracuj", "joinit", "protocol")),
        Delivery("nofluff", 0, [make_nofluff_record("a")], arrives=5),
        Delivery("nofluff", 1, [make_nofluff_record("b")]),
        Delivery("nofluff", 3, [make_nofluff_record("c")]),
        Delivery("protocol", 3, ["null"]),
        Delivery("nofluff", 4, [make_nofluff_record("d", salary_info=["5 000 EUR"])]),
    )
    with pytest.raises(SimulatedCrash), crash_at_commit("silver/offers"):
        refresh_without_publishing(warehouse, landing, dimensions)
    for _ in range(2):
        refresh_without_publishing(warehouse, landing, dimensions)

    runs = warehouse.daily_runs.read()
    crashed_runs = rows(
        runs.where("offers IS NULL AND end_time > start_time"), "run_date", "status"
    )
    assert (
        crashed_runs == [(day(offset), "ERROR") for offset in range(5)]
        and runs.count() == 3 * 5
    )
    assert rows(
        get_latest_attempts(runs).where("end_time > start_time"), *RUN_STATUS_COLUMNS
    ) == [
        (day(0), 0, 0, 1, True, "SUCCESS"),
        (day(1), 3, 0, 1, True, "PARTIAL_SUCCESS"),
        (day(2), 4, 0, 0, True, "ERROR"),
        (day(3), 2, 1, 1, True, "ERROR"),
        (day(4), 3, 0, 1, False, "ERROR"),
    ]
    assert warehouse.daily_run_steps.read().count() == 2 * 5 * 9


def test_run_tolerates_missing_portals_unless_all_are_missing(
    build, dimensions, warehouse
):
    landing = build.landing(
        *(Delivery(portal, 0, []) for portal in ("pracuj", "joinit", "nofluff"))
    )
    for offset in (0, 1):
        with recorded_run(warehouse, DateRanges.of([day(offset)])) as log:
            assert (day(offset), "PENDING") in rows(
                warehouse.runs.read(), "first_date", "status"
            )
            refresh_without_publishing(
                warehouse, landing, dimensions, DateRanges.of([day(offset)]), log
            )
    assert rows(
        warehouse.runs.read(), "first_date", "last_date", "status", "failed_steps"
    ) == [
        (day(0), day(0), "PARTIAL_SUCCESS", 1),
        (day(1), day(1), "ERROR", 4),
    ]


def test_exception_outside_steps_marks_run_and_dates_as_error(warehouse):
    with pytest.raises(SimulatedCrash), recorded_run(warehouse) as log, DailyRunTracker(
        warehouse, log
    ) as tracker:
        tracker.open(DateRanges.of([day(0)]))
        assert rows(warehouse.daily_runs.read(), "status", "end_time") == [
            ("PENDING", None)
        ]
        with log.step("a_step_that_went_well"):
            pass
        raise SimulatedCrash("made up for the test")
    assert rows(warehouse.runs.read(), "status", "first_failed_step") == [
        ("ERROR", "run")
    ]
    assert "made up" in log.events().where("event_type = 'ERROR'").first().error_details
    assert rows(warehouse.daily_runs.read(), "run_date", "status") == [
        (day(0), "ERROR")
    ]

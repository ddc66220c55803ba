from datetime import datetime, timedelta

import pytest

from offerlake.operators import runs
from offerlake.plans.runs import finalise_runs
from tests.support import SimulatedCrash, rows

# One minute before daylight saving time starts in Warsaw.
START_TIME = datetime(2026, 3, 29, 0, 59)


def events(build, *specs):
    """Build events with sequential IDs from (run, step, type, seconds after START_TIME) tuples."""
    return build.table(
        "run_events",
        [
            (
                event_id,
                run_id,
                step,
                event_type,
                START_TIME + timedelta(seconds=seconds),
                f"details {event_id}",
            )
            for event_id, (run_id, step, event_type, seconds) in enumerate(specs)
        ],
    )


def test_next_terminal_event_closes_all_pending_starts(build):
    specs = [
        ("ERROR", 0),
        ("START", 0),
        ("START", 90),
        ("SKIPPED", 900),
        ("ERROR", 900),
        ("START", 900),
    ]
    events_df = events(
        build, *((1, "load", event_type, seconds) for event_type, seconds in specs)
    )
    ledger = runs.build_step_ledger(events_df.union(events_df))
    assert rows(ledger, "step_id", "status", "error_details") == [
        (1, "SKIPPED", "details 3"),
        (2, "SKIPPED", "details 3"),
        (5, "PENDING", None),
    ]


def test_timings_are_in_warsaw_time_and_whole_seconds(build):
    events_df = events(
        build,
        (1, "long", "START", 1),
        (1, "long", "SUCCESS", 100 * 3600 + 1.5),
        (1, "short", "START", 0.4),
        (1, "short", "SUCCESS", 0.8),
    )
    timings = runs.step_timings(runs.build_step_ledger(events_df))
    assert rows(timings, "step_no", "start_local", "end_local", "duration_text") == [
        (1, "2026-03-29 01:59:00", "2026-03-29 01:59:00", "N/A"),
        (2, "2026-03-29 01:59:01", "2026-04-02 06:59:01", "100:00:01"),
    ]


def test_run_fails_only_if_all_sources_or_a_critical_step_fail(build):
    steps = ["scrape_a", "scrape_b", "load"]
    failed_steps = {1: [], 2: ["scrape_b"], 3: ["scrape_a", "scrape_b"], 4: ["load"]}
    specs = [
        (run_id, step, event_type, 0)
        for run_id in failed_steps
        for step in steps
        for event_type in (
            "START",
            "ERROR" if step in failed_steps[run_id] else "SUCCESS",
        )
    ]
    outcomes = runs.get_run_outcomes(events(build, *specs, (5, "load", "ERROR", 0)))
    assert rows(outcomes, "run_id", "status", "total_steps", "first_failed_step") == [
        (1, "SUCCESS", 3, None),
        (2, "PARTIAL_SUCCESS", 3, "scrape_b"),
        (3, "ERROR", 3, "scrape_a"),
        (4, "ERROR", 3, "load"),
        (5, "SUCCESS", 0, None),
    ]


def test_logged_runs_are_finalised_exactly_once(warehouse):
    assert warehouse.run_events().isEmpty()
    first_run = warehouse.start_run()
    second_run = warehouse.start_run()
    with first_run.step("idle") as step:
        step.skip()
    with second_run.step("fine"):
        finalise_runs(warehouse, warehouse.run_events())
    with pytest.raises(SimulatedCrash), second_run.step("broken"):
        raise SimulatedCrash("made up for the test")
    for _ in range(2):
        finalise_runs(warehouse, second_run.events())

    assert second_run.failed_steps == ["broken"]
    assert rows(
        warehouse.runs.read(), "run_id", "status", "total_steps", "pending_steps"
    ) == [
        (first_run.run_id, "SUCCESS", 1, 0),
        (second_run.run_id, "ERROR", 2, 0),
    ]

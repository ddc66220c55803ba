import pytest

from offerlake.days import DateRanges
from offerlake.operators.dictionaries import seeds
from offerlake.plans import gold
from offerlake.plans.dictionaries import extend_calendar, seed_members
from offerlake.plans.restatement import edit_members
from tests.builders import ID, MEMBERS, day, make_evening_timestamp, offer, salary
from tests.support import SimulatedCrash, crash_at_commit, rows


def get_totals_by_period(warehouse, *fact_names):
    totals_df = gold.get_control_totals(warehouse).where(
        f"fact_name IN {fact_names + ('',)}"
    )
    return dict(rows(totals_df, "period_id", "total"))


def test_date_newly_failing_quality_gate_is_retracted_at_every_grain(
    build, dimensions, warehouse
):
    offers = [offer(1, -1), offer(2, 0), offer(3, 1)]
    salaries = [salary(n, 100) for n in (1, 2, 3)]
    gold.build_gold(warehouse, build.silver(offers, salaries=salaries), dimensions)
    assert get_totals_by_period(warehouse, "year_offers") == {2025: 1, 2026: 2}

    salaries += [salary(n, 100, currency="EUR") for n in (1, 2)]
    date_ranges = DateRanges.between(last=day(0))
    gate_results = gold.build_gold(
        warehouse, build.silver(offers, salaries=salaries), dimensions, date_ranges
    )
    assert gate_results == {day(-1): False, day(0): False}
    expected = {20260102: 1, 202601: 1, 2026: 1}
    assert (
        get_totals_by_period(warehouse, "day_offers", "month_offers", "year_offers")
        == expected
    )
    assert (
        get_totals_by_period(
            warehouse, "day_salaries", "month_salaries", "year_salaries"
        )
        == expected
    )


def test_gate_failures_are_cleared_for_corrected_date(build, warehouse):
    assert gold.run_quality_gate(warehouse, build.silver([offer(1, modes=["?"])])) == {
        day(0): False
    }
    assert warehouse.gate_failures.read().count() == 1
    assert gold.run_quality_gate(warehouse, build.silver([offer(1)])) == {day(0): True}
    assert warehouse.gate_failures.read().isEmpty()


def test_late_offers_restate_only_affected_periods_even_after_crash(
    build, dimensions, warehouse
):
    offers = [offer(1, -1), offer(2, 0), offer(3, 1), offer(4, 31)]
    fact_names = ["year_offers"]
    gold.publish_facts(warehouse, build.silver(offers), dimensions, names=fact_names)
    updated_silver = build.silver(
        [*offers, offer(5, 0, created_at=make_evening_timestamp(40))]
    )
    with pytest.raises(SimulatedCrash), crash_at_commit("month_offers"):
        gold.restate_late_days(warehouse, updated_silver, dimensions, fact_names)
    assert gold.restate_late_days(
        warehouse, updated_silver, dimensions, fact_names
    ) == DateRanges.of([day(0)])

    assert get_totals_by_period(warehouse, "month_offers") == {
        202512: 1,
        202601: 3,
        202602: 1,
    }
    assert get_totals_by_period(warehouse, "year_offers") == {2025: 1, 2026: 4}
    replaced_folders = [
        folder
        for table in warehouse.facts.values()
        for folder in table.unused_folders()
    ]
    assert replaced_folders and all(
        folder.endswith(("2026-01", "2026")) for folder in replaced_folders
    )


def test_extend_calendar_adds_only_missing_dates(build, warehouse):
    for offset, expected_count in [(None, 0), (0, 730), (0, 730), (365, 730 + 366)]:
        extend_calendar(warehouse, build.table("silver_offers", [offer(1, offset)]))
        assert warehouse.calendar.read().count() == expected_count
    assert len(warehouse.calendar.folders()) == 2
    assert rows(warehouse.calendar.read().where("d_date_id = 20270103")) == [
        (20270103, day(367), 3, 1, "Styczeń", 1, 2027, 53, 7, True)
    ]


def test_seeding_inserts_missing_members_with_new_ids_idempotently(
    build, dimensions, warehouse
):
    warehouse.members.append(dimensions.members)
    offers = [
        offer(1, levels=["mid", "Mid", None, "B2B"]),
        offer(2, levels=["mid"], contracts=[""]),
    ]
    seed_members(warehouse, seeds(build.table("silver_offers", offers)))
    first_run_rows = rows(warehouse.members.read())
    seed_members(warehouse, seeds(build.table("silver_offers", offers)))

    assert rows(warehouse.members.read()) == first_run_rows
    assert first_run_rows[: len(MEMBERS)] == rows(dimensions.members)
    assert [row[0] for row in first_run_rows] == list(range(1, len(MEMBERS) + 4))
    new_members = {row[1:3] for row in first_run_rows[len(MEMBERS) :]}
    assert new_members == {("level", "mid"), ("level", "B2B"), ("contract", "")}


def test_member_upsert_preserves_ids_and_requires_unique_names(
    build, dimensions, warehouse
):
    warehouse.members.append(dimensions.members)
    updates = [(0, "technology", name, [name.lower()]) for name in ("Java", "Zig")]
    edit_members(warehouse, build.table("dim_members", updates))
    members_df = warehouse.members.read()
    assert members_df.count() == len(MEMBERS) + 1
    assert rows(
        members_df.where("member_name IN ('Java', 'Zig')"), "member_id", "like_patterns"
    ) == [
        (ID["Java"], ["java"]),
        (len(MEMBERS) + 1, ["zig"]),
    ]
    with pytest.raises(ValueError, match="unique"):
        edit_members(warehouse, build.table("dim_members", updates * 2))

from datetime import date

import pytest

from offerlake.days import ALL_DATES, DateRanges
from tests.builders import day
from tests.support import rows


def test_consecutive_dates_merge_into_one_range():
    assert DateRanges.of([day(5), day(0), day(1), day(1)]).spans == (
        (day(0), day(1)),
        (day(5), day(5)),
    )


def test_rejects_reversed_range():
    with pytest.raises(ValueError):
        DateRanges.between(day(1), day(0))


def test_widening_expands_to_period_boundaries():
    leap_year_range = DateRanges.of([date(2024, 2, 10)])
    assert leap_year_range.widened("day") == leap_year_range
    assert leap_year_range.widened("month") == DateRanges.between(
        date(2024, 2, 1), date(2024, 2, 29)
    )
    assert leap_year_range.widened("year") == DateRanges.between(
        date(2024, 1, 1), date(2024, 12, 31)
    )


def test_padding_is_clamped_to_min_and_max_dates():
    assert DateRanges.of([day(0), day(4)]).padded(2) == DateRanges.between(
        day(-2), day(6)
    )
    assert ALL_DATES.padded(30) == ALL_DATES


def test_detects_overlapping_periods():
    date_ranges = DateRanges.between(date(2025, 12, 31), date(2026, 1, 2))
    periods = [
        "2024",
        "2025",
        "2025-11",
        "2025-12",
        "2026-01-02",
        "2026-01-03",
        "undated",
    ]
    assert list(filter(date_ranges.touches, periods)) == [
        "2025",
        "2025-12",
        "2026-01-02",
    ]
    assert not ALL_DATES.touches("undated")


def test_date_predicate_never_returns_null(build):
    dates_df = build.frame("d date", [(None,), (day(0),), (day(1),)])
    result_df = dates_df.select(
        "d", DateRanges.of([day(1)]).contain("d"), DateRanges.of([]).contain("d")
    )
    assert rows(result_df) == [
        (None, False, False),
        (day(0), False, False),
        (day(1), True, False),
    ]


def test_date_predicate_handles_short_and_long_ranges(build):
    selected_dates = [day(n) for n in (0, 2, 3, *range(10, 500))]
    dates_df = build.frame("d date", [(day(n),) for n in range(-1, 502)])
    assert rows(dates_df.where(DateRanges.of(selected_dates).contain("d"))) == [
        (d,) for d in selected_dates
    ]

"""Date ranges that define which calendar days a run covers."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

Grain = Literal["day", "month", "year"]

# Short ranges share one IN list. A predicate per range generates too much code to compile well.
_MAX_ENUMERATED_SPAN_DAYS = 366


@dataclass(frozen=True)
class DateRanges:
    """A set of inclusive date ranges. A daily run and a backfill differ only in this value."""

    spans: tuple[tuple[date, date], ...]

    @classmethod
    def between(cls, first: date | None = None, last: date | None = None) -> DateRanges:
        """Create an inclusive range from `first` to `last`. An omitted bound is open-ended."""
        first, last = first or date.min, last or date.max
        if first > last:
            raise ValueError(f"the first day, {first}, is after the last, {last}")
        return cls(((first, last),))

    @classmethod
    def of(cls, dates: Iterable[date]) -> DateRanges:
        """Create ranges that cover exactly the given dates."""
        return cls._joined((day, day) for day in dates)

    @classmethod
    def _joined(cls, spans: Iterable[tuple[date, date]]) -> DateRanges:
        merged: list[tuple[date, date]] = []
        for first, last in sorted(spans):
            if merged and (first - merged[-1][1]).days <= 1:
                merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
            else:
                merged.append((first, last))
        return cls(tuple(merged))

    def __iter__(self) -> Iterator[date]:
        for first, last in self.spans:
            yield from map(
                date.fromordinal, range(first.toordinal(), last.toordinal() + 1)
            )

    def padded(self, num_days: int) -> DateRanges:
        """Return the ranges extended by `num_days` on both sides."""
        return self._joined(
            (_add_days(first, -num_days), _add_days(last, num_days))
            for first, last in self.spans
        )

    def widened(self, grain: Grain) -> DateRanges:
        """Return the ranges expanded to whole periods of the given grain."""
        return self._joined(
            (_get_period_bounds(first, grain)[0], _get_period_bounds(last, grain)[1])
            for first, last in self.spans
        )

    def closed_by(self, dates: Collection[date]) -> DateRanges:
        """Return the ranges with open bounds replaced by the earliest or latest of `dates`."""
        earliest = min(dates, default=date.max)
        latest = max(dates, default=date.min)
        spans = (
            (
                earliest if first == date.min else first,
                latest if last == date.max else last,
            )
            for first, last in self.spans
        )
        return self._joined((first, last) for first, last in spans if first <= last)

    def as_rows(self, spark: SparkSession, column: str) -> DataFrame:
        """Return a DataFrame with one row per date."""
        sequences_sql = ", ".join(
            f"sequence(DATE'{first}', DATE'{last}')" for first, last in self.spans
        )
        dates_sql = f"flatten(CAST(array({sequences_sql}) AS array<array<date>>))"
        return spark.sql(f"SELECT explode({dates_sql}) AS {column}")

    def touches(self, period: str) -> bool:
        """Check whether any range overlaps a period formatted as YYYY, YYYY-MM or YYYY-MM-DD."""
        prefix_len = len(period)
        return any(
            str(first)[:prefix_len] <= period <= str(last)[:prefix_len]
            for first, last in self.spans
        )

    def contain(self, date_expr: str) -> Column:
        """Check whether a date column or SQL expression is within the ranges; false for null."""
        predicates, date_literals = [], []
        for first, last in self.spans:
            num_days = (last - first).days + 1
            if num_days > _MAX_ENUMERATED_SPAN_DAYS or len(self.spans) == 1:
                predicates.append(f"{date_expr} BETWEEN DATE'{first}' AND DATE'{last}'")
            else:
                date_literals += (
                    f"DATE'{_add_days(first, offset)}'" for offset in range(num_days)
                )
        if date_literals:
            predicates.append(f"{date_expr} IN ({', '.join(date_literals)})")
        return expr(
            f"{date_expr} IS NOT NULL AND ({' OR '.join(predicates) or 'false'})"
        )


ALL_DATES = DateRanges.between()


def _add_days(day: date, num_days: int) -> date:
    return date.fromordinal(
        min(max(day.toordinal() + num_days, 1), date.max.toordinal())
    )


def _get_period_bounds(day: date, grain: Grain) -> tuple[date, date]:
    if grain == "year":
        return date(day.year, 1, 1), date(day.year, 12, 31)
    if grain == "month":
        return day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
    return day, day

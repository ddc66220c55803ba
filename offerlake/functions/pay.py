"""Normalize Silver salaries to a common scale.

Pay is compared and averaged in fixed-point *units* of 1/20,000 PLN per year. Every amount, and
the midpoint of any two, is an integer number of units that a double represents exactly, unlike
an annual amount divided by 12. Tie and threshold comparisons are therefore exact, and division
is deferred until a result is displayed as monthly pay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, try_divide

from offerlake.functions.labels import ANNUALLY, DAILY, HOME_CURRENCY, HOURLY, MONTHLY

# Assumes 20 working days and 160 working hours per month.
PERIODS_PER_YEAR = {MONTHLY: 12, ANNUALLY: 1, DAILY: 20 * 12, HOURLY: 160 * 12}

_UNITS_PER_ZLOTY = 20_000


def is_comparable() -> Column:
    """Check whether a salary row is in PLN and has both bounds and a known pay period."""
    return (
        (col("currency") == HOME_CURRENCY)
        & col("period").isin(*PERIODS_PER_YEAR)
        & expr("salary_min IS NOT NULL AND salary_max IS NOT NULL")
    )


def units(bound_col: str) -> Column:
    """Convert a salary bound to annualized fixed-point units."""
    when_clauses = " ".join(
        f"WHEN '{period}' THEN {count}" for period, count in PERIODS_PER_YEAR.items()
    )
    return expr(
        f"rint(double({bound_col}) * {_UNITS_PER_ZLOTY}) * CASE period {when_clauses} END"
    )


def to_midpoint_units() -> Column:
    """Return the midpoint of the salary range in annualized fixed-point units."""
    return (units("salary_min") + units("salary_max")) / 2


def to_monthly_pay(pay_units: Column | str) -> Column:
    """Convert annualized fixed-point units to PLN per month."""
    return try_divide(pay_units, lit(_UNITS_PER_ZLOTY * PERIODS_PER_YEAR[MONTHLY]))

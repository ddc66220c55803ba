"""Parse amounts, pay period, currency and contract type from a portal's salary text."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)

from offerlake.functions.labels import GROSS, HOME_CURRENCY, HOURLY
from offerlake.functions.lists import let
from offerlake.functions.text import LabelRules, before, match_first_label, piece
from offerlake.schemas import MONEY

# Amounts at or above this threshold are never treated as hourly, even if labeled as such.
MAX_HOURLY_RATE = 1000

EN_DASH = " – "
HYPHEN = " - "
# A hyphen also precedes the contract type, so only a hyphen between digits indicates a range.
HYPHEN_BETWEEN_DIGITS = r"\d\s+-\s+\d"


@dataclass(frozen=True)
class PayFormat:
    """Parsing rules for a portal's salary format.

    Text matching `range_pattern` contains two amounts separated by `dash`; the last amount ends
    at `currency_sign`. The period is set to null if the amount is below its `period_floors` entry.
    """

    range_pattern: str
    dash: str
    currency_sign: str | None
    decimal_mark: str
    periods: LabelRules
    contracts: LabelRules
    salary_types: LabelRules
    salary_types_by_contract: LabelRules = field(default_factory=dict)
    default_salary_type: str | None = GROSS
    period_floors: Mapping[str, int] = field(default_factory=dict)
    foreign_currencies: LabelRules = field(default_factory=dict)

    def entry(
        self, index: Column, amount_text: Column, terms: Column, contract: Column
    ) -> Column:
        """Build a salary entry with parsed amounts and unclassified terms and contract text."""
        is_range = amount_text.rlike(self.range_pattern)
        min_text = when(is_range, before(amount_text, self.dash)).otherwise(
            self._before_sign(amount_text)
        )
        max_text = self._before_sign(
            when(is_range, piece(amount_text, self.dash, 2)).otherwise(amount_text)
        )
        return struct(
            index.alias("index"),
            self._amount(min_text).alias("low"),
            self._amount(max_text).alias("high"),
            lower(terms).alias("terms"),
            contract.alias("contract"),
        )

    def salary(self, entry: Column, salary_max: Column) -> Column:
        """Convert an `entry` to a Silver salary struct with `salary_max` as its upper bound."""
        salary_min = entry["low"]
        terms = entry["terms"]
        contract = entry["contract"]
        contract_type = let(
            lower(contract),
            lambda text: match_first_label(text, self.contracts, contract),
        )
        inferred_salary_type = match_first_label(
            lower(contract), self.salary_types_by_contract, self.default_salary_type
        )
        period = let(
            match_first_label(terms, self.periods),
            lambda label: self._if_likely(label, salary_min),
        )
        return struct(
            entry["index"].alias("item_index"),
            contract_type.alias("contract_type"),
            salary_min.alias("salary_min"),
            salary_max.alias("salary_max"),
            match_first_label(terms, self.foreign_currencies, HOME_CURRENCY).alias(
                "currency"
            ),
            period.alias("period"),
            match_first_label(terms, self.salary_types, inferred_salary_type).alias(
                "salary_type"
            ),
        )

    def salaries(
        self, texts: Column, get_contract: Callable[[Column, Column], Column]
    ) -> Column:
        """Parse a salary from each array element that starts with a positive amount.

        `get_contract` returns the contract for a given text and index. If the upper bound cannot
        be parsed, it falls back to the lower bound.
        """
        entries = transform(
            texts,
            lambda text, index: self.entry(
                index, text, text, get_contract(text, index)
            ),
        )
        valid_entries = F.filter(
            entries, lambda entry: entry["terms"].rlike(r"^\d") & (entry["low"] > 0)
        )
        return transform(
            valid_entries,
            lambda entry: self.salary(entry, coalesce(entry["high"], entry["low"])),
        )

    def _before_sign(self, text: Column) -> Column:
        return before(text, self.currency_sign) if self.currency_sign else text

    def _amount(self, text: Column) -> Column:
        numeric_text = regexp_replace(text, f"[^0-9{self.decimal_mark}]+", "")
        return replace(numeric_text, lit(","), lit(".")).try_cast(MONEY)

    def _if_likely(self, period: Column, amount: Column) -> Column:
        is_plausible = when(period == HOURLY, amount < MAX_HOURLY_RATE)
        for period_name, min_amount in self.period_floors.items():
            is_plausible = is_plausible.when(
                period == period_name, amount >= min_amount
            )
        return when(is_plausible.otherwise(True), period)

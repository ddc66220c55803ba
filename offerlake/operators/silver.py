"""Access to normalised offers and their attributes, independent of storage layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from offerlake.days import DateRanges
from offerlake.operators.normalise import unnest

_CHILD_TABLE_KEYS = {"technologies": "mention_id", "salaries": "salary_id"}
_LIST_KEYS = {"salaries": "item_index"}


@dataclass(frozen=True)
class Silver:
    """Offers, with each attribute kind stored either as an array column or in a child table.

    The warehouse always stores arrays so that readers avoid a join. Child tables, keyed by
    `offer_id`, support Silver data that was built externally.
    """

    offers: DataFrame
    child_tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def where(self, condition: Column | str) -> Silver:
        """Filter offers by a condition."""
        return replace(self, offers=self.offers.where(condition))

    def on(self, days: DateRanges) -> Silver:
        """Filter offers to the given dates."""
        return self.where(days.contain("offer_date"))

    def dated(self) -> Silver:
        """Drop offers with a null `offer_date`."""
        return self.where("offer_date IS NOT NULL")

    def latest_day(self) -> Silver:
        """Filter offers to the latest `offer_date`."""
        latest_date = self.offers.agg(F.max("offer_date")).first()[0]
        return self.where(col("offer_date") == lit(latest_date))

    def with_offers(self, offers: DataFrame) -> Silver:
        """Return a copy with filtered or enriched `offers` and the same child tables."""
        return replace(self, offers=offers)

    def children(self, kind: str) -> DataFrame:
        """Return one row per attribute of the given kind, with all of its offer's columns."""
        if kind in self.child_tables:
            return self.offers.join(self.child_tables[kind], "offer_id")
        return self.offers.select("*", unnest(kind, col(kind)))

    def child_table(self, kind: str) -> DataFrame:
        """Return attribute rows with `offer_id` only. May include offers not in `self.offers`."""
        if kind in self.child_tables:
            return self.child_tables[kind]
        return self.offers.select("offer_id", unnest(kind, col(kind)))

    def child_key(self, kind: str) -> str:
        """Return the column that, with `offer_id`, best identifies a row of the given kind."""
        keys = _CHILD_TABLE_KEYS if kind in self.child_tables else _LIST_KEYS
        return keys.get(kind, "offer_id")

"""Change tracking for dates whose downstream layers are stale."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from offerlake import schemas
from offerlake.frames import create_local_df
from offerlake.sources.stored_table import StoredTable


class Change(NamedTuple):
    """A Bronze change for a date and portal. If portal is None, only the date's facts are stale."""

    offer_date: date
    portal: str | None = None


class ChangedDates(StoredTable):
    """The set of pending changes, which stays small because it is tracked at date granularity.

    A job records a date before modifying any data, and the rebuild clears it as its final step.
    An interrupted run therefore never leaves a stale date untracked.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, schemas.CHANGED_DATES)

    def changes(self) -> set[Change]:
        """Return all pending changes."""
        return (
            {Change(*row) for row in self.read().collect()} if self.folders() else set()
        )

    def note(self, changes: Iterable[Change]) -> None:
        """Record changes as pending."""
        if changes := set(changes):
            self.append(create_local_df(self.spark, schemas.CHANGED_DATES, changes))

    def clear(self, changes: Iterable[Change]) -> None:
        """Remove changes that have been propagated to Gold."""
        if not (changes := set(changes)):
            return
        if remaining := self.changes() - changes:
            self.overwrite(
                create_local_df(self.spark, schemas.CHANGED_DATES, remaining)
            )
        else:
            self._commit([], self.folders())

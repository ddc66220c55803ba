"""Compact the small files produced by daily runs."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Row

from offerlake.frames import map_concurrently
from offerlake.sources.ranged_table import RangePartitionedTable
from offerlake.sources.stored_table import StoredTable, SummaryTable, get_folder_period
from offerlake.sources.usage import get_period_sizes

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionPolicy:
    """Compact periods with at least `min_rows` whose files average below `small_file_rows`."""

    min_rows: int = 1_000
    small_file_rows: int = 500_000

    def needs_rewrite(self, n_files: int, n_rows: int) -> bool:
        """Return whether a period with these file and row counts needs compaction."""
        return (
            n_rows >= self.min_rows
            and n_files > 1
            and n_rows < n_files * self.small_file_rows
        )

    def files_for(self, n_rows: int) -> int:
        """Return a target file count low enough that the period is not compacted again."""
        return math.ceil(n_rows / (2 * self.small_file_rows))


@dataclass(frozen=True)
class CompactionResult:
    """The initial file count and compaction outcome for one stored period."""

    period: str
    files_before: int
    rewritten: bool
    error: str | None = None


def compact(
    table: StoredTable, policy: CompactionPolicy = CompactionPolicy()
) -> list[CompactionResult]:
    """Rewrite a table's fragmented periods into fewer files without changing its data.

    Each period is swapped in independently, so a failed or interrupted rewrite leaves it unchanged.
    A summary table's writes and a range-partitioned table's small partitions are merged first.
    """
    if len(unmerged_folders := _get_unmerged_folders(table)) > 1:
        table.consolidate(unmerged_folders)
    folders = table.folders()

    def compact_period(size: Row) -> CompactionResult:
        if not policy.needs_rewrite(size.files, size.rows):
            return CompactionResult(size.period, size.files, rewritten=False)
        period_folders = [
            folder for folder in folders if get_folder_period(folder) == size.period
        ]
        try:
            table.rewrite(period_folders, policy.files_for(size.rows))
        except Exception as error:
            logger.exception("could not compact %s of %s", size.period, table.path)
            return CompactionResult(
                size.period, size.files, rewritten=False, error=str(error)
            )
        return CompactionResult(size.period, size.files, rewritten=True)

    return map_concurrently(
        table.spark, compact_period, sorted(get_period_sizes(table).collect())
    )


def _get_unmerged_folders(table: StoredTable) -> list[str]:
    if isinstance(table, RangePartitionedTable):
        sizes = get_period_sizes(table).collect()
        small_periods = {
            size.period for size in sizes if 2 * size.rows < table.part_rows
        }
        return [
            folder
            for folder in table.folders()
            if get_folder_period(folder) in small_periods
        ]
    return table.folders() if isinstance(table, SummaryTable) else []

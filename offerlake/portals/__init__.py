"""Supported job portals. All portal-specific logic lives in one class per portal."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from offerlake.frames import union_all
from offerlake.portals.base import Portal
from offerlake.portals.joinit import Joinit
from offerlake.portals.nofluff import Nofluff
from offerlake.portals.pracuj import Pracuj
from offerlake.portals.protocol import Protocol

PORTALS: Mapping[str, Portal] = {
    portal.name: portal for portal in (Pracuj(), Nofluff(), Joinit(), Protocol())
}

# Raw (Bronze) DataFrames keyed by portal name.
RawTables = Mapping[str, DataFrame]


def union_portals(
    raw_tables: RawTables, get_columns: Callable[[Portal], Iterable[Column | str]]
) -> DataFrame:
    """Union the raw tables, selecting a `portal` column and `get_columns(portal)` from each."""
    return union_all(
        df.select(lit(name).alias("portal"), *get_columns(PORTALS[name]))
        for name, df in raw_tables.items()
    )

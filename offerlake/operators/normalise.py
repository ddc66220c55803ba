"""Normalise the four portals' raw tables into a common offer schema.

Each attribute is computed per row as an array, so normalisation needs no shuffle and rows with
duplicate ids never pick up each other's attributes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    replace,
    struct,
    transform,
    trim,
)

from offerlake.functions import labels
from offerlake.functions.lists import or_empty
from offerlake.functions.text import (
    MISSING_VALUE,
    trim_to_null,
    match_first_label,
    folded,
)
from offerlake.functions.times import timestamp_literal
from offerlake.operators.dimensions import Dimensions
from offerlake.portals import Portal, RawTables, union_portals

LINEAGE_COLUMNS = ("raw_id", "bronze_file_id", "offer_date", "source_offer_id")

STAGED_COLUMNS = (
    "title",
    "company_name",
    "employment_type",
    "job_modes",
    "job_modes_2",
    "job_contract",
    "job_schedule",
    "specialization",
    "employer_address",
    "city",
    "region",
    "country",
)


def _normalise_texts(texts: Column, placeholder: str) -> Column:
    return F.filter(
        transform(texts, folded), lambda text: ~text.isin("", placeholder.lower())
    )


def _distinct_entries(texts: Column) -> Column:
    """Trim and deduplicate strings, dropping nulls, blanks and missing-value placeholders."""
    empty_values = array(lit(None), lit(""), lit(MISSING_VALUE))
    return array_except(
        transform(or_empty(texts), lambda text: trim(text)), empty_values
    )


def _typed_entries(
    groups: Column, field: str, formatter: Callable[[Column], Column]
) -> Column:
    def tag_entries(group: str, type_id: int) -> Column:
        return transform(
            _distinct_entries(groups[group]),
            lambda text: struct(
                formatter(text).alias(field), lit(type_id).alias("requirement_type_id")
            ),
        )

    return concat(
        tag_entries("required", labels.REQUIRED),
        tag_entries("optional", labels.OPTIONAL),
    )


def _levels(texts: Column) -> Column:
    return transform(
        _normalise_texts(texts, MISSING_VALUE),
        lambda text: match_first_label(text, labels.LEVEL_RULES, text),
    )


def _normalise_contracts(texts: Column) -> Column:
    normalised = _normalise_texts(texts, labels.ANY_CONTRACT)
    return array_distinct(
        transform(
            normalised,
            lambda text: match_first_label(text, labels.CONTRACT_RULES, text),
        )
    )


def _normalise_schedule(text: Column) -> Column:
    return match_first_label(text, labels.SCHEDULE_RULES)


def _normalise_schedules(texts: Column) -> Column:
    schedules = transform(_normalise_texts(texts, MISSING_VALUE), _normalise_schedule)
    return array_distinct(array_compact(schedules))


def _normalise_specs(names: Column) -> Column:
    return array_distinct(
        F.filter(names, lambda name: ~trim(name).isin("", MISSING_VALUE))
    )


def _normalise_locations(locations: Column) -> Column:
    return array_distinct(
        F.filter(locations, lambda location: location["city"].isNotNull())
    )


def _normalise_technologies(groups: Column) -> Column:
    return _typed_entries(groups, "technology_name", lambda name: name)


def _normalise_requirements(groups: Column) -> Column:
    """Deduplicate, then strip bullets. Entries that differ only by a bullet are both kept."""
    return _typed_entries(
        groups, "requirement_text", lambda text: trim(replace(text, lit("•")))
    )


@dataclass(frozen=True)
class Attribute:
    """An attribute array's normalisation function and, for scalar elements, their column name."""

    finish: Callable[[Column], Column]
    element: str | None = None


# Each attribute kind is extracted by the `Portal` method of the same name.
ATTRIBUTES = {
    "levels": Attribute(_levels, "level_name"),
    "modes": Attribute(array_distinct, "mode_name"),
    "contracts": Attribute(_normalise_contracts, "contract_name"),
    "schedules": Attribute(_normalise_schedules, "schedule_name"),
    "specs": Attribute(_normalise_specs, "specialization_name"),
    "locations": Attribute(_normalise_locations),
    "technologies": Attribute(_normalise_technologies),
    "benefits": Attribute(_distinct_entries, "benefit_name"),
    "requirements": Attribute(_normalise_requirements),
    "responsibilities": Attribute(_distinct_entries, "responsibility_text"),
    "salaries": Attribute(lambda salaries: salaries),
}


def get_accepted_rows(raw: RawTables, loads: DataFrame) -> RawTables:
    """Return the raw rows for `loads` (from `get_accepted_loads`), with `LINEAGE_COLUMNS`."""
    renames = {"source_file_id": "bronze_file_id", "offer_id": "source_offer_id"}
    return {
        name: df.withColumnsRenamed(renames).join(
            loads.where(col("portal") == name).drop("portal"), "bronze_file_id"
        )
        for name, df in raw.items()
    }


def staged_offers(accepted: RawTables) -> DataFrame:
    """Union the portals' cleaned text columns under common names, with nulls for missing ones."""

    def build_columns(portal: Portal) -> list[Column]:
        cleaned = {name: trim_to_null(source) for name, source in portal.staged.items()}
        null_string = lit(None).cast("string")
        return [cleaned.get(name, null_string).alias(name) for name in STAGED_COLUMNS]

    return union_portals(
        accepted, lambda portal: [*LINEAGE_COLUMNS, *build_columns(portal)]
    )


def build_offer_headers(accepted: RawTables, dimensions: Dimensions) -> DataFrame:
    """Return one row per accepted raw row of a known portal, with its key and cleaned title."""
    headers = union_portals(accepted, _header_columns).join(
        dimensions.ids("portal", "portal"), "portal"
    )
    return headers.select(
        "portal",
        "raw_id",
        _offer_key().alias("offer_key"),
        col("d_portal_id").alias("portal_id"),
        *LINEAGE_COLUMNS[1:],
        "url",
        "title",
        "company_name",
    )


def build_nested_offers(accepted: RawTables, now: datetime) -> DataFrame:
    """Build Silver in its stored form: one row per accepted raw row, with attributes as arrays."""
    offers = union_portals(
        accepted,
        lambda portal: [
            *_header_columns(portal),
            *(_extract_attribute(portal, kind) for kind in ATTRIBUTES),
        ],
    )
    return offers.withColumns(
        {
            "offer_id": _offer_key(),
            "created_at": timestamp_literal(now),
            **{kind: _normalise_attribute(kind) for kind in ATTRIBUTES},
        }
    )


def extract_attribute_rows(
    raw: RawTables, kind: str, keep: Sequence[str] = ("raw_id",)
) -> DataFrame:
    """Explode one attribute kind into rows, along with `portal` and the raw columns in `keep`."""
    arrays_df = union_portals(
        raw, lambda portal: [*keep, _extract_attribute(portal, kind)]
    )
    return arrays_df.select("portal", *keep, unnest(kind, _normalise_attribute(kind)))


def unnest(kind: str, items: Column) -> Column:
    """Explode an attribute array into one row per element, using the element's column names."""
    element = ATTRIBUTES[kind].element
    return explode(items).alias(element) if element else inline(items)


def unmapped_schedules(raw: RawTables) -> DataFrame:
    """Return the schedule texts that match no rule and are therefore dropped from Silver."""
    arrays_df = union_portals(
        raw, lambda portal: ["raw_id", _extract_attribute(portal, "schedules")]
    )
    texts = array_distinct(_normalise_texts(col("schedules"), MISSING_VALUE))
    exploded_df = arrays_df.withColumn("schedule_text", explode(texts)).drop(
        "schedules"
    )
    return exploded_df.where(_normalise_schedule(col("schedule_text")).isNull())


def _header_columns(portal: Portal) -> list[Column | str]:
    company_name = trim_to_null(portal.staged["company_name"]).alias("company_name")
    return [*LINEAGE_COLUMNS, "url", portal.title().alias("title"), company_name]


def _offer_key() -> Column:
    """Build a unique offer key from the raw row's lineage. The key is stable across reruns."""
    return concat_ws(":", "portal", "bronze_file_id", "raw_id")


# Cached because these expressions take hundreds of JVM calls to build and never change.
@cache
def _extract_attribute(portal: Portal, kind: str) -> Column:
    return getattr(portal, kind)().alias(kind)


@cache
def _normalise_attribute(kind: str) -> Column:
    return or_empty(ATTRIBUTES[kind].finish(col(kind)))

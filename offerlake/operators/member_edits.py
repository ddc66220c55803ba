"""Apply edits to the manually maintained dimensions and determine their impact on stored offers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, concat, lit, sort_array

from offerlake.frames import collect_distinct_dates, union_all
from offerlake.operators.dictionaries import build_new_members
from offerlake.operators.dimensions import OFFER_LISTS, Dimensions
from offerlake.operators.silver import Silver
from offerlake.operators.specialisation import by_priority, by_votes
from offerlake.sources.scratch import materialize

MEMBER_KEY = ["dim_name", "member_name"]

_ATTRIBUTE_BY_DIMENSION = {"technology": "technologies", "benefit": "benefits"}


def upsert_members(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `existing` on `MEMBER_KEY` and return all members.

    Fact tables reference member ids, so existing members keep their ids and are never deleted.
    Ids in `updates` are ignored.
    """
    invalid_keys = (
        updates.groupBy(MEMBER_KEY)
        .count()
        .where("count > 1 OR (dim_name || member_name) IS NULL")
    )
    if example := invalid_keys.first():
        raise ValueError(f"members need unique, complete names: {example}")
    ids = existing.select("member_id", *MEMBER_KEY).union(
        build_new_members(existing, updates)
    )
    upserts = updates.drop("member_id").join(ids, MEMBER_KEY)
    unchanged = existing.join(updates.select(MEMBER_KEY), MEMBER_KEY, "left_anti")
    return unchanged.unionByName(upserts, allowMissingColumns=True).select(
        existing.columns
    )


def get_affected_dates(
    silver: Silver, before: Dimensions, after: Dimensions
) -> list[date]:
    """Return the dates with an offer or mention that maps to different members after the edit.

    Only changed dimensions are checked, and only each date's distinct text values are matched.
    """
    changed_dims = (
        _symmetric_difference(before.terms, after.terms)
        .select("dim_name")
        .distinct()
        .collect()
    )
    date_dfs = [
        _get_remapped_dates(silver.dated(), dimension, before, after)
        for (dimension,) in changed_dims
    ]
    return collect_distinct_dates(union_all(date_dfs), "offer_date") if date_dfs else []


def _get_remapped_dates(
    silver: Silver, dimension: str, before: Dimensions, after: Dimensions
) -> DataFrame:
    if dimension in OFFER_LISTS:
        column = OFFER_LISTS[dimension].partition(".")[0]
        offer_arrays = materialize(
            silver.offers.select("offer_date", column).distinct()
        )
        mappings = (
            _map_to_members(offer_arrays, dimension, snapshot)
            for snapshot in (before, after)
        )
        return _symmetric_difference(*mappings).select("offer_date")
    if dimension in _ATTRIBUTE_BY_DIMENSION:
        name_column = f"{dimension}_name"
        names = silver.children(_ATTRIBUTE_BY_DIMENSION[dimension]).select(
            "offer_date", name_column
        )
        names = materialize(names.distinct())
        matches = (
            snapshot.match_spellings(names, name_column, dimension)
            for snapshot in (before, after)
        )
        return names.join(
            _symmetric_difference(*matches), name_column, "left_semi"
        ).select("offer_date")
    # Every technology mention has a requirement type, while no fact table references the portal.
    return silver.offers.where(lit(dimension == "requirement_type")).select(
        "offer_date"
    )


def _map_to_members(
    offer_arrays: DataFrame, dimension: str, dimensions: Dimensions
) -> DataFrame:
    """Map each array to the member ids that its offers are counted under in the fact tables."""
    member_ids = sort_array(array_distinct(f"{dimension}_matches.member_id"))
    if dimension == "spec":
        member_ids = concat(by_priority()["member_id"], by_votes()["member_id"])
    matched = dimensions.with_matches(offer_arrays, dimension)
    return matched.select(*offer_arrays.columns, member_ids.alias("members"))


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows present in exactly one input. Both inputs must already be deduplicated."""
    return left.union(right).groupBy(left.columns).count().where("count = 1")

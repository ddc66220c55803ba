"""Select the single specialisation that each offer is counted under.

The base demand fact uses the highest-priority matched member. The other facts use the member
matched by the most of the offer's names (one vote each). Remaining ties go to the lowest member id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    explode_outer,
    size,
    sort_array,
    struct,
    transform,
)

from offerlake.operators.dimensions import Dimensions


def by_priority() -> Column:
    """Return the highest-priority match as a one-element array, empty if nothing matched."""
    return F.slice(sort_array("spec_matches"), 1, 1)


def by_votes() -> Column:
    """Return the most-voted match and its negated vote count as an array of at most one struct."""
    member_ids = col("spec_matches.member_id")

    def build_sort_key(match: Column) -> Column:
        minus_votes = size(array_remove(member_ids, match["member_id"])) - size(
            member_ids
        )
        return struct(
            minus_votes.alias("minus_votes"),
            match["rank"].alias("rank"),
            match["member_id"].alias("member_id"),
        )

    return F.slice(
        sort_array(transform(array_distinct("spec_matches"), build_sort_key)), 1, 1
    )


def with_spec(
    offers: DataFrame,
    dimensions: Dimensions,
    strategy: Callable[[], Column] = by_votes,
    *,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Add `d_spec_id`. Offers without a specialisation are dropped unless `keep_unmatched`."""
    explode = explode_outer if keep_unmatched else F.explode
    matched_df = dimensions.with_matches(offers, "spec")
    return matched_df.withColumn("d_spec_id", explode(strategy()["member_id"])).drop(
        "spec_matches"
    )


def compare_spec_strategies(offers: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return both strategies' results for each matched offer, and whether they agree."""
    return (
        dimensions.with_matches(offers, "spec")
        .withColumn("best", F.explode(by_priority()))
        .withColumn("most_voted", F.explode(by_votes()))
        .selectExpr(
            "offer_id",
            "best.member_id AS priority_spec_id",
            "most_voted.member_id AS votes_spec_id",
            "bigint(-most_voted.minus_votes) AS match_count",
            "best.member_id = most_voted.member_id AS agree",
        )
    )

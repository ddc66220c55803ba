"""Fuzzy matching that helps dimension maintainers distinguish misspellings from new names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    levenshtein,
    lower,
    struct,
    when,
)

from offerlake.frames import union_all
from offerlake.functions.text import city_key
from offerlake.operators.dimensions import ANCHOR_LENGTH, SUBSTRINGS_SQL, Dimensions
from offerlake.operators.silver import Silver
from offerlake.sources.scratch import materialize

# Maps each dimension to the attribute kind that references its members, and the name column.
MENTION_SOURCES = {
    "technology": ("technologies", "technology_name"),
    "location": ("locations", "city"),
    "spec": ("specs", "specialization_name"),
}
NAME_KEY = ["dim_name", "name"]

_CHARACTERS_PER_EDIT = 4


def suggest_members(silver: Silver, dimensions: Dimensions) -> DataFrame:
    """Suggest a member for each unmatched technology, city and specialisation `name`.

    Each name comes with its `mentions` count. `suggested_id` and `suggested_name` identify the
    member of that dimension with the smallest edit `distance`, with ties going to the lowest id.
    Names are compared trimmed, lowercased and without Polish accents, allowing one edit per four
    characters of the member's name. Names with no close match get nulls and are probably new.
    """
    unmatched_df = materialize(get_unmatched_names(silver, dimensions))
    return unmatched_df.join(
        _find_nearest_members(unmatched_df, dimensions.members), NAME_KEY, "left"
    )


def get_unmatched_names(silver: Silver, dimensions: Dimensions) -> DataFrame:
    """Count the `mentions` of each `dim_name` and `name` that matches no pattern or alias."""
    mentions = union_all(
        silver.child_table(kind).selectExpr(
            f"'{dimension}' AS dim_name", f"{column} AS name"
        )
        for dimension, (kind, column) in MENTION_SOURCES.items()
    )
    names = materialize(
        mentions.dropna().groupBy(NAME_KEY).agg(count("*").alias("mentions"))
    )
    text = when(col("dim_name") == "location", city_key("name")).otherwise(
        lower("name")
    )
    pattern_matches = dimensions.join_terms(names.withColumn("text", text)).select(
        NAME_KEY
    )
    aliases = dimensions.terms.where("dim_name = 'spec'").select("dim_name", "term")
    return names.join(pattern_matches.union(aliases), NAME_KEY, "left_anti")


def _find_nearest_members(names: DataFrame, members: DataFrame) -> DataFrame:
    """Find each name's nearest member within the allowed edit distance.

    A member name that allows k edits is split into k + 1 segments; any close name must contain one.
    Candidate pairs come from an equi-join of the names' short substrings with the segment prefixes,
    and Levenshtein distance is computed only for those pairs.
    """
    normalised_df = members.withColumn("plain", city_key("member_name"))
    normalised_df = normalised_df.withColumn(
        "edits", expr(f"int(length(plain) div {_CHARACTERS_PER_EDIT})")
    )
    start, end = (
        f"int({index} * length(plain) div (edits + 1))" for index in ("n", "(n + 1)")
    )
    prefix_sql = (
        f"substring(plain, {start} + 1, least({end} - {start}, {ANCHOR_LENGTH}))"
    )
    prefixes_sql = f"transform(sequence(0, edits), n -> {prefix_sql})"
    member_segments = normalised_df.select(
        "dim_name",
        "member_id",
        "member_name",
        "plain",
        "edits",
        expr(f"explode({prefixes_sql}) piece"),
    )
    candidate = struct(
        "distance",
        col("member_id").alias("suggested_id"),
        col("member_name").alias("suggested_name"),
    )
    return (
        names.withColumn("text", city_key("name"))
        .withColumn("piece", explode(expr(SUBSTRINGS_SQL)))
        .join(member_segments, ["dim_name", "piece"])
        .where("abs(length(text) - length(plain)) <= edits")
        .withColumn("distance", levenshtein("text", "plain"))
        .where("distance <= edits")
        .groupBy(NAME_KEY)
        .agg(F.min(candidate).alias("nearest"))
        .select(
            *NAME_KEY,
            "nearest.suggested_id",
            "nearest.suggested_name",
            "nearest.distance",
        )
    )

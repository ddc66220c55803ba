"""Match an offer's text values to dimension members.

A member is matched by its *terms*: its name, its aliases (specialisations) or its LIKE patterns
(technologies, benefits and locations).
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable
from functools import cached_property, reduce
from operator import or_
from threading import Lock

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    from_json,
    like,
    lit,
    lower,
    posexplode,
    row_number,
    struct,
    transform,
    try_element_at,
    when,
)

from offerlake.functions.labels import MODE_MEMBERS
from offerlake.functions.lists import or_empty
from offerlake.functions.text import city_key
from offerlake.operators.skew import look_up
from offerlake.sources.scratch import materialize

PATTERN_DIMENSIONS = ("technology", "benefit", "location")

# Dimensions matched directly on the offer row, mapped to their source array columns.
OFFER_LISTS = {
    "spec": "specs",
    "level": "levels",
    "mode": "modes",
    "contract": "contracts",
    "location": "locations.city",
}

# Dimensions with at most this many terms are inlined in the query plan to avoid a shuffle.
# Larger ones fall back to a join, which gives the same result.
MAX_INLINE_TERMS = 1000

ANCHOR_LENGTH = 3
# Members without a priority sort last.
_DEFAULT_RANK = 2**31
_MATCH_SCHEMA = "struct<rank bigint, member_id bigint, text string>"

# The matching rules are SQL strings because the warehouse views reuse them.
_MODE_LABELS = ", ".join(f"'{name}', '{label}'" for label, name in MODE_MEMBERS.items())
TERM_COLUMNS = (
    "dim_name",
    "member_id",
    f"coalesce(priority, {_DEFAULT_RANK}) AS rank",
    f"""explode(array_distinct(array_compact(CASE
        WHEN dim_name IN {PATTERN_DIMENSIONS} THEN like_patterns
        WHEN dim_name = 'spec' THEN spec_aliases
        WHEN dim_name = 'mode' THEN array(map({_MODE_LABELS})[member_name])
        ELSE array(member_name) END))) AS term""",
)
# Sanitise `term` for LIKE: Spark rejects a trailing backslash or one before a literal character.
LIKE_SQL = r"""if(
    term RLIKE r'(?s)\A(?:[^\\]|\\.)*+\z',
    regexp_replace(term, r'(?s)(\\[%_\\])|\\(.)', '$1$2'), NULL)"""
# Prefix of the longest literal substring in `term`, used as a join key; empty if there is none.
ANCHOR_SQL = rf"""left(
    array_max(transform(split(term, r'[%_\\]'), x -> (length(x) AS size, x AS run))).run,
    {ANCHOR_LENGTH})"""
# All distinct substrings of `text` up to ANCHOR_LENGTH characters, including the empty string.
SUBSTRINGS_SQL = "array_distinct(concat(array(''), {}))".format(
    ", ".join(
        f"regexp_extract_all(text, '(?s)(?=(.{{{n + 1}}}))')"
        for n in range(ANCHOR_LENGTH)
    )
)


class Dimensions:
    """Manually maintained dimensions, backed by a single members table."""

    def __init__(
        self, members: DataFrame, max_inline_terms: int = MAX_INLINE_TERMS
    ) -> None:
        self.members = members
        self._max_inline_terms = max_inline_terms
        self._terms_lock = Lock()

    def ids(self, dimension: str, name_column: str) -> DataFrame:
        """Return a name-to-id lookup table with columns `name_column` and `d_<dimension>_id`."""
        return self.members.where(col("dim_name") == dimension).selectExpr(
            f"member_name AS {name_column}", f"member_id AS d_{dimension}_id"
        )

    def known(self, dimension: str, names: Iterable[str]) -> list[str]:
        """Return the sorted subset of `names` that exist in the dimension."""
        members = self.ids(dimension, "name").where(col("name").isin(*names))
        return sorted(row.name for row in members.select("name").distinct().collect())

    @cached_property
    def terms(self) -> DataFrame:
        """One row per member and distinct term: dim_name, member_id, rank, term and `like`.

        `like` is the term as a valid Spark LIKE pattern, or null if it can never match.
        """
        return self.members.selectExpr(*TERM_COLUMNS).withColumn("like", expr(LIKE_SQL))

    def with_matches(self, offers: DataFrame, dimension: str) -> DataFrame:
        """Add `<dimension>_matches`: one (rank, member_id, text) per element and matched member."""
        output_column = f"{dimension}_matches"
        texts = normalize_offer_texts(dimension)
        with self._terms_lock:
            inline_terms = self._inline_terms.get(dimension)
        if inline_terms is None:
            return self._join_matches(offers, dimension, texts, output_column)
        match_fn = _match_patterns if dimension in PATTERN_DIMENSIONS else _match_names
        return offers.withColumn(output_column, match_fn(texts, inline_terms))

    def with_members(self, offers: DataFrame, *dimensions: str) -> DataFrame:
        """Add a `<dimension>_ids` array of distinct matched member ids for each dimension."""
        for dimension in dimensions:
            offers = self.with_matches(offers, dimension)
        return offers.selectExpr(
            f"* EXCEPT ({', '.join(f'{name}_matches' for name in dimensions)})",
            *(
                f"array_distinct({name}_matches.member_id) AS {name}_ids"
                for name in dimensions
            ),
        )

    def spellings(self, mentions: DataFrame, column: str, dimension: str) -> DataFrame:
        """Materialise a mapping from each distinct `column` value to its `d_<dimension>_id`s.

        Mentions far outnumber distinct spellings, so patterns are evaluated once per spelling.
        """
        return materialize(self.match_spellings(mentions, column, dimension))

    def match_spellings(
        self, mentions: DataFrame, column: str, dimension: str
    ) -> DataFrame:
        """Return the same mapping as `spellings`, evaluated lazily."""
        texts = mentions.select(column).distinct().withColumn("text", lower(column))
        matched = self.join_terms(texts.withColumn("dim_name", lit(dimension)))
        return matched.selectExpr(column, f"member_id AS d_{dimension}_id").distinct()

    def join_terms(self, texts: DataFrame) -> DataFrame:
        """Join rows with `dim_name` and `text` columns to every pattern that matches the text.

        A text can only match a pattern if it contains the pattern's literal characters. Using a
        short literal substring as the join key avoids comparing every text with every pattern.
        """
        patterns = self.terms.where(col("dim_name").isin(*PATTERN_DIMENSIONS))
        candidates = texts.withColumn("anchor", explode(expr(SUBSTRINGS_SQL))).join(
            patterns.withColumn("anchor", expr(ANCHOR_SQL)), ["dim_name", "anchor"]
        )
        return candidates.where(like("text", "like")).drop("anchor", "like")

    @cached_property
    def _inline_terms(self) -> dict[str, list[Row]]:
        """Collected terms for each `OFFER_LISTS` dimension small enough to inline in the plan."""
        row_num = row_number().over(
            Window.partitionBy("dim_name").orderBy("member_id", "term")
        )
        numbered = self.terms.where(col("dim_name").isin(*OFFER_LISTS)).withColumn(
            "n", row_num
        )
        terms = {dimension: [] for dimension in OFFER_LISTS}
        for row in numbered.where(col("n") <= self._max_inline_terms + 1).collect():
            terms[row.dim_name].append(row)
        return {
            name: rows
            for name, rows in terms.items()
            if len(rows) <= self._max_inline_terms
        }

    def _join_matches(
        self, offers: DataFrame, dimension: str, texts: Column, output_column: str
    ) -> DataFrame:
        offers = offers.withColumn("_texts", texts)
        array_counts = offers.groupBy("_texts").agg(count("*").alias("_offers"))
        elements = array_counts.select(
            "*", posexplode("_texts").alias("position", "text")
        )
        elements = elements.withColumn("dim_name", lit(dimension))
        if dimension in PATTERN_DIMENSIONS:
            matched = self.join_terms(elements)
        else:
            exact_terms = self.terms.withColumnRenamed("term", "text")
            matched = elements.join(exact_terms, ["dim_name", "text"])
        match_struct = struct("rank", "member_id", "text").alias(output_column)
        # Include unmatched arrays in the lookup, since they can be hot keys too.
        matches_by_array = (
            matched.select("_texts", "_offers", "position", match_struct)
            .distinct()
            .unionByName(array_counts, allowMissingColumns=True)
            .groupBy("_texts", "_offers")
            .agg(collect_list(output_column).alias(output_column))
        )
        salt_source = col(
            "offer_id" if "offer_id" in offers.columns else offers.columns[0]
        )
        joined = look_up(offers, matches_by_array, ["_texts"], "_offers", salt_source)
        return joined.drop("_texts", "_offers")


def normalize_offer_texts(dimension: str) -> Column:
    """Return the offer's array column for a dimension, normalised for term matching."""
    texts = or_empty(OFFER_LISTS[dimension])
    return transform(texts, city_key) if dimension == "location" else texts


def explode_members(df: DataFrame, *dimensions: str) -> DataFrame:
    """Explode each `<dimension>_ids` into `d_<dimension>_id`, giving one row per combination."""
    for dimension in dimensions:
        # With a plain explode, Spark would infer a filter that re-evaluates the match expression.
        df = df.selectExpr("*", f"explode_outer({dimension}_ids) AS d_{dimension}_id")
    return df.where(
        " AND ".join(f"d_{dimension}_id IS NOT NULL" for dimension in dimensions)
    )


def _match_names(texts: Column, terms: list[Row]) -> Column:
    by_text = defaultdict(list)
    for row in terms:
        by_text[row.term].append(
            {"rank": row.rank, "member_id": row.member_id, "text": row.term}
        )
    lookup = from_json(lit(json.dumps(by_text)), f"map<string, array<{_MATCH_SCHEMA}>>")
    return flatten(
        transform(texts, lambda text: or_empty(try_element_at(lookup, text)))
    )


def _match_patterns(texts: Column, terms: list[Row]) -> Column:
    patterns_by_member = defaultdict(list)
    for term in terms:
        if term.like is not None:
            patterns_by_member[term.member_id].append(term.like)

    def match_text(text: Column) -> Column:
        member_ids = (
            when(reduce(or_, map(text.like, patterns)), member_id)
            for member_id, patterns in patterns_by_member.items()
        )
        return transform(
            array_compact(array(*member_ids).cast("array<bigint>")),
            lambda member_id: struct(lit(_DEFAULT_RANK), member_id, text).cast(
                _MATCH_SCHEMA
            ),
        )

    return flatten(transform(texts, match_text))

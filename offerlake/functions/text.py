"""Helpers for cleaning, splitting and classifying free text.

Trimming removes only spaces (U+0020); tabs and non-breaking spaces are preserved.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    split,
    substring_index,
    translate,
    trim,
    when,
)

# Maps each label to the lowercase tokens that match it, in order of precedence.
LabelRules = Mapping[str, Sequence[str]]

# Placeholder that the portals use for missing values.
MISSING_VALUE = "N/A"

# Polish letters with diacritics and the ASCII equivalents used in city patterns.
POLISH_LETTERS = "ąćęłńóśźż"
ASCII_EQUIVALENTS = "acelnoszz"

# Captures the contents of the last pair of parentheses.
LAST_PARENTHESES = r"\(([^)]+)\)[^(]*$"


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if it is blank."""
    return nullif(trim(text), lit(""))


def folded(text: Column | str) -> Column:
    """Trim and lowercase the text."""
    return lower(trim(text))


def normalize_name(name: Column | str) -> Column:
    """Normalize a company name or title for comparison, returning null if it is missing."""
    normalized = folded(name)
    return when(~normalized.isin("", MISSING_VALUE.lower()), normalized)


def city_key(city: Column | str) -> Column:
    """Trim, lowercase and strip Polish diacritics from a city for location pattern matching."""
    return translate(folded(city), POLISH_LETTERS, ASCII_EQUIVALENTS)


def split_on(text: Column | str, *separators: str) -> Column:
    """Split the text on any of the literal separators, keeping blank parts."""
    return split(text, "|".join(map(re.escape, separators)))


def before(text: Column | str, separator: str) -> Column:
    """Return the substring before the first separator, or the whole text if there is none."""
    return substring_index(text, separator, 1)


def piece(text: Column | str, separator: str, part_number: int) -> Column:
    """Return the delimited part at `part_number` (1-based), or an empty string if there is none.

    Equivalent to `split_part`, but avoids compiling a regular expression for every value.
    """
    escaped_sep = re.escape(separator)
    return regexp_extract(
        text,
        rf"(?s)\A(?>.*?{escaped_sep}){{{part_number - 1}}}(.*?)(?:{escaped_sep}|\z)",
        1,
    )


def extract_last_parenthesized(text: Column | str) -> Column:
    """Return the contents of the last pair of parentheses, or an empty string if there is none."""
    return regexp_extract(text, LAST_PARENTHESES, 1)


def has_token(text: Column, tokens: Sequence[str]) -> Column:
    """Check whether the text contains any of the tokens, treating % as a wildcard."""

    def contains_token(token: str) -> Column:
        prefix, wildcard, _ = token.partition("%")
        contains_prefix = text.contains(prefix)
        return (
            contains_prefix & text.like(f"%{token}%") if wildcard else contains_prefix
        )

    return reduce(or_, map(contains_token, tokens))


def match_first_label(
    text: Column, rules: LabelRules, default: Column | str | None = None
) -> Column:
    """Return the first label with a token in the lowercase text, or `default` if none match."""
    case_expr = None
    for label, tokens in rules.items():
        is_match = has_token(text, tokens)
        case_expr = (
            when(is_match, label)
            if case_expr is None
            else case_expr.when(is_match, label)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)

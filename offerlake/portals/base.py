"""Base class and shared column helpers for job portals."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    expr,
    lit,
    lower,
    named_struct,
    struct,
    upper,
)

from offerlake.functions.text import MISSING_VALUE, trim_to_null, has_token

TEXT = "string"
STRING_ARRAY = "array<string>"
DEFAULT_COUNTRY = "PL"


class Portal(ABC):
    """A portal's record schema and the mapping from its raw columns to offer attributes.

    Attribute methods return column expressions over the raw table, with types common to all portals.
    Shared normalisation rules are applied downstream by `operators.normalise`.
    """

    name: str
    # Portal-specific raw columns and their data types.
    fields: Mapping[str, str]
    # Maps each staging column that the portal provides to its raw source column.
    staged: Mapping[str, str]
    # Raw columns that should be populated in every record.
    mandatory: Sequence[str]

    id_key = "id"
    pay_key = "salary_info"
    # Whether to skip records without `date_posted` as incomplete.
    needs_posting_date = False
    # Expression for `schedules`, kept as SQL because a view also uses it.
    schedule_texts = f"CAST(array() AS {STRING_ARRAY})"

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the portal's Bronze table."""
        fields_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in self.fields.items()
        )
        lineage_ddl = "raw_id bigint, source_file_id bigint"
        return f"{lineage_ddl}, offer_id string, {fields_ddl}, loaded_at timestamp_ntz"

    @property
    def json_fields(self) -> Mapping[str, str]:
        """The field names and data types of a source JSON record, excluding its id."""
        return self.fields

    def raw_columns(self) -> dict[str, Column]:
        """Return expressions over `json_fields` for raw columns that are not copied directly."""
        return {}

    def is_missing(self, field: str) -> str:
        """Return a SQL predicate that is true when a raw row lacks the mandatory field."""
        return f"nvl(trim({field}), '') = '' OR upper({field}) = '{MISSING_VALUE}'"

    @property
    def missing_columns(self) -> str:
        """A SQL expression listing the mandatory fields missing from a raw row."""
        name_exprs = (
            f"if({self.is_missing(field)}, '{field}', NULL)" for field in self.mandatory
        )
        return f"concat_ws(', ', {', '.join(name_exprs)}) AS missing_columns"

    def title(self) -> Column:
        """Return the cleaned job title for Silver."""
        return trim_to_null(self.staged["title"])

    @abstractmethod
    def levels(self) -> Column:
        """Return an array of seniority level strings."""

    @abstractmethod
    def modes(self) -> Column:
        """Return an array of work mode labels. Keywords and defaults are portal-specific."""

    @abstractmethod
    def contracts(self) -> Column:
        """Return an array of contract type strings."""

    @abstractmethod
    def locations(self) -> Column:
        """Return an array of location structs built with `place`."""

    @abstractmethod
    def technologies(self) -> Column:
        """Return technology names, grouped with `by_requirement_type`."""

    @abstractmethod
    def salaries(self) -> Column:
        """Return an array of salary ranges parsed with the portal's `PayFormat`."""

    def schedules(self) -> Column:
        """Return an array of work schedule strings."""
        return expr(self.schedule_texts)

    def specs(self) -> Column:
        """Return an array of specialisation names."""
        return empty_string_array()

    def benefits(self) -> Column:
        """Return an array of benefit names."""
        return empty_string_array()

    def requirements(self) -> Column:
        """Return requirement descriptions, grouped with `by_requirement_type`."""
        return by_requirement_type(empty_string_array(), empty_string_array())

    def responsibilities(self) -> Column:
        """Return an array of responsibility descriptions."""
        return empty_string_array()


def empty_string_array() -> Column:
    """Return an empty `array<string>` column."""
    return array().cast(STRING_ARRAY)


def by_requirement_type(required: Column | str, optional: Column | str) -> Column:
    """Build a struct of an offer's `required` and `optional` string arrays."""
    return named_struct(lit("required"), required, lit("optional"), optional)


def place(
    city: Column, region: Column | None, country: Column | str = DEFAULT_COUNTRY
) -> Column:
    """Build a location struct, trimming each field and converting blanks to null."""
    return struct(
        trim_to_null(city).alias("city"),
        trim_to_null(lit(region)).alias("region"),
        trim_to_null(lit(country)).alias("country"),
    )


def is_city_name(address: Column, excluded_words: Sequence[str]) -> Column:
    """Return false if the address contains digits (a street address) or any excluded word."""
    return ~(address.rlike(r"\d") | has_token(lower(address), excluded_words))


def contains_na(texts: Column | str, *, ignore_case: bool) -> Column:
    """Return whether any of the strings contains N/A."""
    concatenated = concat_ws(" ", texts)
    return (upper(concatenated) if ignore_case else concatenated).contains(
        MISSING_VALUE
    )

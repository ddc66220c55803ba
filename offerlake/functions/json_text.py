"""Strict JSON parsing."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    overlay,
    regexp_replace,
    substr,
    substring,
    transform,
    when,
)

from offerlake.functions.lists import let, literal_map

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized to avoid collisions with keys in the input.
_SENTINEL_KEY = f"end_{uuid4().hex}"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+")'
_TYPES_BY_FIRST_CHAR = {
    "s": "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def parse_json_object(text: Column | str, schema: str) -> Column:
    """Parse text as a struct or map, returning null unless it is exactly one JSON object.

    On its own, `from_json` parses malformed input as a struct of nulls and ignores content after
    the first value. To detect both, the text is wrapped in an array and followed by a sentinel,
    which parses as the second element only if the text is well formed with no trailing content.
    """
    is_struct = schema.startswith("struct<")
    element_schema = (
        f"{schema.removesuffix('>')}, {_SENTINEL_KEY} string>" if is_struct else schema
    )
    wrapped_json = concat(lit("["), text, lit(f',{{"{_SENTINEL_KEY}": "end"}}]'))

    def unwrap_if_valid(elements: Column) -> Column:
        parsed = (
            get(elements, 0).dropFields(_SENTINEL_KEY)
            if is_struct
            else get(elements, 0)
        )
        return when(get(elements, 1)[_SENTINEL_KEY].isNotNull(), parsed)

    return let(
        from_json(wrapped_json, f"array<{element_schema}>", STRICT_JSON_OPTIONS),
        unwrap_if_valid,
    )


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one JSON object."""
    return parse_json_object(text, "struct<id string>").isNotNull()


def extract_key_codes(text: Column | str) -> Column:
    """Return one code per distinct top-level key, or null if the text is not a JSON object.

    A code is the first character of the key's value followed by the key. `from_json` drops the
    quotes that distinguish "1" from 1, so every string, including keys, is first prefixed with "s".
    """
    prefixed_json = regexp_replace(text, _JSON_STRING, '"s$1')

    def encode_keys(entries: Column) -> Column:
        return transform(
            array_distinct(map_keys(entries)),
            lambda key: overlay(
                key, coalesce(substring(entries[key], 1, 1), lit("n")), 1
            ),
        )

    return let(parse_json_object(prefixed_json, "map<string, string>"), encode_keys)


def decode_key_code(code_col: str) -> list[Column]:
    """Decode a code from `extract_key_codes` into `json_key` and `value_type` columns."""
    value_type = literal_map(_TYPES_BY_FIRST_CHAR)[substring(code_col, 1, 1)]
    return [
        substr(code_col, lit(2)).alias("json_key"),
        coalesce(value_type, lit("number")).alias("value_type"),
    ]

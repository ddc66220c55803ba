"""Helpers for array and map columns."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    explode,
    expr,
    from_json,
    get,
    lit,
    nvl,
    size,
    transform,
    when,
)


def or_empty(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return nvl(items, expr("array()"))


def joined(*arrays: Column | str) -> Column:
    """Concatenate arrays, treating null arrays as empty."""
    return concat(*map(or_empty, arrays))


def is_empty(items: Column | str) -> Column:
    """Check whether the array is null or empty."""
    return size(or_empty(items)) == 0


def literal_list(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is a single constant in the query plan regardless of size."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def with_bucket_index(
    df: DataFrame, output_col: str, boundaries: Sequence[int], value_col: str
) -> DataFrame:
    """Add `output_col` with the count of sorted `boundaries` <= `value_col`, or 0 for null.

    Each binary search step is a projection because Spark compiles those but interprets lambdas.
    """
    boundary_array = literal_list(boundaries, "long")
    bucket_index = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        candidate_index = bucket_index + 2**power
        meets_boundary = get(boundary_array, candidate_index - 1) <= col(value_col)
        df = df.withColumn(
            output_col, when(meets_boundary, candidate_index).otherwise(bucket_index)
        )
    return df


def literal_map(mapping: Mapping) -> Column:
    """Build a map literal from a small Python mapping. Missing keys return null."""
    return create_map(*(lit(part) for entry in mapping.items() for part in entry))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it repeatedly."""
    return get(transform(array(value), lambda x: func(x)), 0)


def with_pushdown_barrier(column: Column) -> Column:
    """Prevent Spark from inlining an expensive expression into downstream filters."""
    return explode(array(column))

"""SQL building blocks for spans in long texts. Each takes near-linear time in a text's length."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    printf,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from offerlake.functions.lists import let

_UTF32_BOM = b"\x00\x00\xfe\xff"


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """The sum, or the maximum, of an array of counts up to and including each element.

    Appending in `aggregate` would copy the array at every step. This combines the array with
    itself shifted by 1, 2, 4, ... places instead.
    """

    def with_shifted(sums: Column, step: Column) -> Column:
        shift = call_function("shiftleft", lit(1), step)
        return transform(
            sums, lambda own, i: combine(own, coalesce(get(sums, i - shift), lit(0)))
        )

    def totals(values: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
        return aggregate(steps, values, with_shifted)

    return let(numbers.cast("array<int>"), totals)


def regex_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """The leftmost non-overlapping matches of a pattern that cannot match the empty string.

    Each has its `value`, its `start` and exclusive `end` in code points, and up to
    `context_chars` of the text `before` and `after` it, as far as the neighbouring match.
    """

    def place(values: Column, gaps: Column) -> Column:
        strides = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(strides),
            lambda end, i: struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                right(gaps[i], lit(context_chars)).alias("before"),
                left(gaps[i + 1], lit(context_chars)).alias("after"),
            ),
        )

    def locate(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return let(gaps, lambda bound: place(values, bound))

    return let(regexp_extract_all(text, lit(pattern), 0), locate)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """The part of a text under each span (`start`, `end`).

    `substring` walks a string from its beginning, so the text is cut in a fixed-width encoding.
    """

    def cut(wide: Column, span: Column) -> Column:
        part = substring(wide, span["start"] * 4 + 1, (span["end"] - span["start"]) * 4)
        return decode(concat(lit(_UTF32_BOM), part), "UTF-32")

    wide_text = when(size(spans) > 0, encode(text, "UTF-32"))
    return let(wide_text, lambda wide: transform(spans, lambda span: cut(wide, span)))


def merge_overlaps(spans: Column) -> Column:
    """Of spans in order of `start`, the first of each overlapping chain, stretched over it."""

    def merge(bound: Column, reach: Column) -> Column:
        def stretched(firsts: Column) -> Column:
            def end_of_chain(number: Column) -> Column:
                return reach[coalesce(get(firsts, number + 1), size(bound)) - 1]

            return transform(
                firsts, lambda i, n: bound[i].withField("end", end_of_chain(n))
            )

        def opens_chain(i: Column) -> Column:
            return bound[i]["start"] >= coalesce(get(reach, i - 1), lit(0))

        return let(F.filter(transform(bound, lambda _, i: i), opens_chain), stretched)

    return let(
        spans,
        lambda s: let(prefix_scan(s["end"], greatest), lambda reach: merge(s, reach)),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with each span, in order of `start`, replaced by `[KIND]`. Overlaps become one."""

    def write(apart: Column) -> Column:
        gaps = zip_with(
            array_prepend(apart["end"], 0),
            array_append(apart["start"], length(text)),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )
        labels = transform(apart, lambda span: printf(lit("[%s]"), upper(span["kind"])))
        parts = zip_with(
            extract_span_texts(text, gaps),
            labels,
            lambda gap, tag: concat_ws("", gap, tag),
        )
        return array_join(parts, "")

    return when(size(spans) > 0, let(merge_overlaps(spans), write)).otherwise(text)


def concat_sorted_spans(spans_by_kind: Sequence[Column]) -> Column:
    """Several arrays of spans as one, by `start` and then in the order of the arrays."""

    def ranked(spans: Column, rank: int) -> Column:
        return transform(
            spans,
            lambda s: struct(s["start"], lit(rank).alias("rank"), s.alias("span")),
        )

    together = concat(
        *(ranked(spans, rank) for rank, spans in enumerate(spans_by_kind))
    )
    return sort_array(together)["span"]

import random
import re
from itertools import accumulate

from pyspark.sql.functions import col, greatest

from offerlake.llm.expressions import (
    mask_spans,
    merge_overlaps,
    regex_matches,
    prefix_scan,
    extract_span_texts,
)

SPANS_TYPE = "array<struct<kind:string, start:int, end:int>>"


def test_prefix_scan_computes_running_sums_and_maxima(build):
    rng = random.Random(1)
    arrays = [
        [rng.randrange(50) for _ in range(size)] for size in [*range(10), 16, 17, 1000]
    ]
    df = build.frame("x array<int>", [(numbers,) for numbers in arrays])
    results = df.select(
        "x", prefix_scan(col("x")), prefix_scan(col("x"), greatest)
    ).collect()
    for numbers, sums, maxima in results:
        assert (sums, maxima) == (
            list(accumulate(numbers)),
            list(accumulate(numbers, max)),
        )


def test_regex_matches_and_span_extraction_use_code_point_offsets(build):
    texts = ["", "none", "1", "😀12é﻿345 6", "7﻿8"]
    pattern = "﻿?[0-9]+"
    matches_col = regex_matches(col("text"), pattern, context_chars=1)
    df = build.frame("text string", [(text,) for text in texts])
    df = df.select("text", matches_col, extract_span_texts(col("text"), matches_col))
    for text, matches, span_texts in df.collect():
        assert [(m.start, m.end) for m in matches] == [
            m.span() for m in re.finditer(pattern, text)
        ]
        assert span_texts == [m.value for m in matches] == re.findall(pattern, text)
        if text.startswith("😀"):
            assert [(m.before, m.after) for m in matches] == [
                ("😀", "é"),
                ("é", " "),
                (" ", ""),
            ]


def test_merges_overlapping_but_not_adjacent_spans(build):
    spans = [("a", 1, 6), ("b", 2, 3), ("c", 5, 7), ("d", 7, 8)]
    df = build.frame(
        f"text string, spans {SPANS_TYPE}", [("😀12345678", spans), ("plain", [])]
    )
    result_df = df.select(
        merge_overlaps(col("spans")), mask_spans(col("text"), col("spans"))
    )
    assert [
        ([tuple(span) for span in merged], text) for merged, text in result_df.collect()
    ] == [
        ([("a", 1, 7), ("d", 7, 8)], "😀[A][D]8"),
        ([], "plain"),
    ]

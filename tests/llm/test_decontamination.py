import math
import random

import pytest
from pyspark.sql.functions import size

from offerlake.llm import decontamination
from offerlake.llm.decontamination import decontaminate, find_benchmark_passages
from offerlake.llm.words import ALPHANUMERIC
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    force_salted_joins,
    with_conflicting_columns,
    tokenize,
)
from tests.support import sort_rows, rows

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(text, items, window_words, shingle_words, containment):
    words = tokenize(text, ALPHANUMERIC)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item, ALPHANUMERIC)
        window_size = min(len(item), window_words)
        shingle_size = min(window_size, shingle_words)
        offsets = range(window_size - shingle_size + 1)
        for item_start in range(len(item) - window_size + 1 if item else 0):
            for doc_start in range(len(words) - window_size + 1):
                doc_window, item_window = (
                    words[doc_start : doc_start + window_size],
                    item[item_start : item_start + window_size],
                )
                overlap = sum(
                    doc_window[i : i + shingle_size]
                    == item_window[i : i + shingle_size]
                    for i in offsets
                )
                if overlap >= math.ceil(containment * len(offsets)):
                    matched_positions |= set(range(doc_start, doc_start + window_size))
                    matched_ids |= {item_id} - {None}
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        sorted(matched_positions),
    )


@pytest.mark.parametrize(
    ("settings", "sieve_bits"),
    [((6, 3, 1.0), 20), ((8, 2, 0.75), 20), ((5, 5, 1.0), 1)],
)
def test_detected_passages_match_brute_force(build, monkeypatch, settings, sieve_bits):
    monkeypatch.setattr(decontamination, "SIEVE_CELL_BITS", sieve_bits)
    rng = random.Random(1)

    def generate_text(num_words):
        tokens = rng.choices(["a", "A", "b", "É", "é"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in tokens)

    items = [
        (item_id, generate_text(num_words))
        for item_id, num_words in enumerate([4, 5, 9, 14, 30, 30])
    ]
    items += [
        (6, None),
        (7, "?!"),
        (8, "twice"),
        (8, "an id"),
        (None, "another"),
        (9, items[3][1]),
    ]
    texts = [
        (doc_id, generate_text(rng.randrange(50))) for doc_id in range(120)
    ] + EDGE_CASE_ROWS
    benchmark = with_conflicting_columns(build.frame(BENCHMARK_SCHEMA, items))
    result = find_benchmark_passages(
        documents(build, texts), benchmark, *settings
    ).collect()

    def expand_spans(spans):
        return [position for span in spans for position in range(span.start, span.end)]

    expected = sort_rows(
        (doc_id, *brute_force_contamination(text, items, *settings))
        for doc_id, text in texts
    )
    actual = (
        (r.doc_id, r.n_words, r.n_hit, r.item_ids, expand_spans(r.spans))
        for r in result
    )
    assert sort_rows(actual) == expected
    assert 20 < sum(row.n_hit > 0 for row in result) < 120


def test_match_at_end_of_long_text_drops_only_that_row(build):
    rng = random.Random(2)
    item = prose(rng, 25)
    long_text = prose(rng, 200_000)
    nine_word_quote, ten_word_quote = (
        " ".join(item.split()[3 : 3 + count]) for count in (9, 10)
    )
    clean_rows = [(1, f"{long_text} {nine_word_quote}"), *EDGE_CASE_ROWS]
    docs = documents(
        build, [*clean_rows, (1, f"{long_text} {ten_word_quote}"), (None, item)]
    )
    decontaminated_df = decontaminate(docs, build.frame(BENCHMARK_SCHEMA, [(1, item)]))
    assert decontaminated_df.columns == docs.columns
    assert rows(decontaminated_df, "doc_id", "text") == sort_rows(clean_rows)


def test_finds_all_occurrences_of_frequent_passage_with_salted_joins(
    build, monkeypatch
):
    force_salted_joins(monkeypatch, decontamination)
    rng = random.Random(3)
    item = prose(rng, 15)
    texts = [(n, f"{prose(rng, n % 7)} {'' if n % 3 else item}") for n in range(300)]
    result = find_benchmark_passages(
        documents(build, texts), build.frame(BENCHMARK_SCHEMA, [(1, item)])
    )
    assert rows(result, "doc_id", "n_hit") == [
        (n, 0 if n % 3 else 15) for n in range(300)
    ]


def test_item_ids_for_shared_instruction_are_collected_once(build, monkeypatch):
    force_salted_joins(monkeypatch, decontamination)
    original_items_fn = decontamination._items
    captured_dfs = []

    def capture_items(*args):
        captured_dfs.append(original_items_fn(*args))
        return captured_dfs[0]

    monkeypatch.setattr(decontamination, "_items", capture_items)
    instruction = prose(random.Random(4), 10)
    benchmark = build.frame(
        BENCHMARK_SCHEMA, [(n, f"{instruction} q{n}") for n in range(500)]
    )
    docs = documents(
        build, [(n, f"{instruction if n % 2 else ''} own{n}") for n in range(400)]
    )
    result = find_benchmark_passages(
        docs, benchmark, about_items=lambda ids: [size(ids)]
    )
    assert rows(result, "doc_id", "size(item_ids)") == [
        (n, n % 2 * 500) for n in range(400)
    ]
    assert rows(captured_dfs[0].selectExpr("rows", "size(item_ids)")) == [
        (200, 0),
        (200, 500),
    ]


def test_handles_empty_benchmark_or_corpus(build):
    empty_benchmark, single_item_benchmark = (
        build.frame(BENCHMARK_SCHEMA, items) for items in ([], [(1, "a")])
    )
    assert rows(
        find_benchmark_passages(documents(build, [(1, "a b")]), empty_benchmark)
    ) == [(1, 2, 0, [], [])]
    assert find_benchmark_passages(
        documents(build, []), single_item_benchmark
    ).isEmpty()

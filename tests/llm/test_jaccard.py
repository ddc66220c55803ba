import random
from fractions import Fraction

import pyarrow as pa
import pytest

from offerlake.llm import jaccard, linking, overlaps, shingle_sets, tiles
from offerlake.llm.jaccard import JaccardJoin
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    brute_force_near_duplicates,
    count_compared_sets,
    documents,
    generate_near_duplicates,
    force_salted_joins,
    generate_similar_texts,
)
from tests.support import sort_rows, rows


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9),
        JaccardJoin(5, 0.8, fragments=3, block_sets=16),
        JaccardJoin(2, 0.4, fragments=1, block_shingles=500),
    ],
)
def test_components_and_link_counts_match_brute_force(build, join):
    texts = generate_similar_texts(random.Random(join.shingle_words))
    expected = brute_force_near_duplicates(texts, join.shingle_words, join.threshold)
    assert rows(join.components(documents(build, texts), count_links=True)) == expected


def test_salting_frequent_shingles_preserves_links(build, monkeypatch):
    force_salted_joins(monkeypatch, jaccard, linking, shingle_sets)
    monkeypatch.setattr(linking, "_EDGES_PER_TASK", 3)
    texts = generate_similar_texts(random.Random(7))
    result_df = JaccardJoin(5, 0.8, block_sets=8).components(
        documents(build, texts), count_links=True
    )
    assert rows(result_df) == brute_force_near_duplicates(texts, 5, 0.8)


@pytest.mark.parametrize("width", [1, 5])
def test_deduplicate_keeps_component_representatives(build, width):
    texts = list(
        enumerate(text for _, text in generate_similar_texts(random.Random(width)))
    )
    expected = {
        (component,)
        for _, _, component, _ in brute_force_near_duplicates(texts, width, 0.8)
    }
    deduped_df = JaccardJoin(width, 0.8, block_sets=32).deduplicate(
        documents(build, texts)
    )
    assert rows(deduped_df, "doc_id") == sort_rows(expected)


@pytest.mark.parametrize(("copies", "changed"), [(3_000, 1), (8_000, 2)])
def test_shuffle_volume_is_linear_in_component_size(
    build, monkeypatch, copies, changed
):
    # Two copies with two changed words each fall below the threshold and link only transitively.
    compared_counts = count_compared_sets(monkeypatch, JaccardJoin, "_links")
    docs = documents(build, generate_near_duplicates(copies, 200, changed))
    components_df = JaccardJoin(3, 0.9, block_sets=256).components(docs)
    assert rows(components_df) == [(doc_id, 198, 0) for doc_id in range(copies)]
    assert copies <= sum(compared_counts) < 3.5 * copies


def test_deduplicate_also_matches_on_former_texts(build):
    current = [
        (1, "a b c"),
        (2, "rest"),
        (3, "rest"),
        (4, "other"),
        (5, "more"),
        (None, "p q"),
    ]
    former = [(2, "a b c"), (4, "x y"), (5, "x y"), (6, "p q"), (None, "rest")]
    deduped_df = JaccardJoin(1).deduplicate(
        documents(build, current), documents(build, former)
    )
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "p q"),
        (1, "a b c"),
        (4, "other"),
    ]


def test_deduplicate_keeps_first_document_and_threshold_is_inclusive(build):
    words = [f"w{i}" for i in range(100_000)]
    originals = [(1, " ".join(words)), (3, " ".join(words[20_001:])), (4, "a b c d e")]
    duplicates = [(2, " ".join(words[:80_000])), (5, "A b c d"), (None, "a b c d e")]
    docs = documents(build, originals + duplicates + EDGE_CASE_ROWS)
    deduped_df = JaccardJoin(shingle_words=1, threshold=0.8).deduplicate(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text") == sort_rows(
        {*originals, *EDGE_CASE_ROWS}
    )


def test_empty_input_returns_no_rows(build):
    assert JaccardJoin().components(documents(build, [])).isEmpty()


@pytest.mark.parametrize(("right_block", "filled_blocks"), [(0, 1), (1, 2), (1, 1)])
def test_tile_fragment_counts_sum_to_exact_overlaps(
    monkeypatch, right_block, filled_blocks
):
    monkeypatch.setattr(tiles, "_PRODUCT_COLUMNS", 3)
    rng = random.Random(3)
    sets = [set(rng.sample(range(24), rng.randrange(12, 22))) for _ in range(30)]
    blocks = [set_id % filled_blocks for set_id in range(len(sets))]

    def make_fragment(fragment_id):
        return pa.table(
            {
                "left_block": [0] * len(sets),
                "right_block": [right_block] * len(sets),
                "set_id": range(len(sets)),
                "block": blocks,
                "cell": range(len(sets)),
                "n_shingles": [len(shingles) for shingles in sets],
                "copies": range(1, len(sets) + 1),
                "segment": [
                    [x for x in shingles if x % 3 == fragment_id] for shingles in sets
                ],
            }
        )

    def is_linked(i, j):
        is_candidate = i != j and (blocks[i] != blocks[j] or not right_block)
        return is_candidate and 3 * len(sets[i] & sets[j]) >= 2 * len(sets[i] | sets[j])

    partials = pa.concat_tables(
        overlaps.count_in_fragment(make_fragment(n)) for n in range(3)
    )
    actual = overlaps.aggregate_overlap_links(partials, Fraction(2, 3)).to_pydict()
    expected = {i: sum(j + 1 for j in range(30) if is_linked(i, j)) for i in range(30)}
    assert dict(zip(actual["cell"], actual["n_links"])) == {
        i: n for i, n in expected.items() if n
    }


def test_deduplicate_is_transitive_across_former_and_current_texts(spark):
    def make_text(prefix):
        return " ".join(f"{prefix}{i}" for i in range(30))

    # 1 matches 2's former text, 2 matches 3's former text, and 3 matches 4. 5 and 6 are unmatched.
    current = [(1, "a"), (2, "b"), (3, "c"), (4, "c"), (5, "d"), (6, "e"), (None, "f")]
    former = [(2, "a"), (3, "b"), (5, "g")]
    docs, former_docs = (
        spark.createDataFrame(
            [(key, make_text(prefix)) for key, prefix in records],
            "doc_id long, text string",
        )
        for records in (current, former)
    )
    deduped_rows = JaccardJoin().deduplicate(docs, former_texts=former_docs).collect()
    assert sorted((row.doc_id for row in deduped_rows), key=str) == [1, 5, 6, None]

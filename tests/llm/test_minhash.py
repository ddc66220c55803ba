import random

import numpy as np
import pytest

from offerlake.llm import linking, shingle_sets
from offerlake.llm.minhash import MinHashDedup
from offerlake.llm.sketching import EMPTY_BIN, band_keys, sketch_sets
from offerlake.llm.words import mix64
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


def hashes(rng, count):
    return rng.integers(2**64, size=count, dtype=np.uint64)


def test_sketch_matches_reference_without_early_stopping():
    bins, rng = 8, np.random.default_rng(1)
    sets = [hashes(rng, size) for size in (3, 0, 1, 40, 2, 500)]
    salts = mix64(
        mix64(np.ones(2 * bins, np.uint64)) + np.arange(2 * bins, dtype=np.uint64)
    )

    def compute_reference_sketch(elements):
        sketch = [int(EMPTY_BIN)] * bins
        for round_idx, salt in enumerate(salts):
            for hash_value in mix64(elements + salt).tolist():
                bin_idx = (
                    (hash_value >> 32) * bins >> 32
                    if round_idx < bins
                    else round_idx - bins
                )
                sketch[bin_idx] = min(
                    sketch[bin_idx], round_idx * 2**48 + hash_value % 2**48
                )
        return sketch

    sketches = sketch_sets(sets, bins)
    assert sketches.tolist() == [
        compute_reference_sketch(elements) for elements in sets
    ]
    assert (sketches == EMPTY_BIN).any(axis=1).tolist() == [
        not len(elements) for elements in sets
    ]


@pytest.mark.parametrize("union", [20, 200, 4_000])
def test_sketches_estimate_jaccard_and_share_an_lsh_band_at_threshold(union):
    rng, sets = np.random.default_rng(union), []
    for _ in range(400):
        union_hashes = hashes(rng, union)
        sets += [union_hashes[union // 20 :], union_hashes[: -union // 10]]
    sketches = sketch_sets(sets, 192)
    agreement = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.85, abs=0.005)
    assert agreement.std() < 1.1 * np.sqrt(0.85 * 0.15 / 192)
    keys = band_keys(sketches, 32)
    assert (keys[::2] == keys[1::2]).any(axis=1).all()
    assert len(np.unique(keys[::2])) == keys[::2].size


@pytest.mark.parametrize("salted", [False, True])
def test_components_match_brute_force(build, monkeypatch, salted):
    dedup = (
        MinHashDedup(2, 0.7, 40, 3, block_sets=32)
        if salted
        else MinHashDedup(5, 0.85, 32, 6)
    )
    if salted:
        force_salted_joins(monkeypatch, linking, shingle_sets)
    texts = generate_similar_texts(random.Random(salted))
    expected = brute_force_near_duplicates(texts, dedup.shingle_words, dedup.threshold)
    assert dedup.miss_chance < 1e-6
    assert rows(dedup.components(documents(build, texts))) == sort_rows(
        (doc_id, size, component, doc_id == component)
        for doc_id, size, component, _ in expected
    )


def test_shuffle_volume_is_linear_in_component_size(build, monkeypatch):
    # Two copies with two changed words each fall below the threshold and link only transitively.
    compared_counts = count_compared_sets(monkeypatch, MinHashDedup, "_confirmed")
    docs = documents(build, generate_near_duplicates(8_000, 200, 2))
    components_df = MinHashDedup(5, 0.85, 32, 6, block_sets=256).components(docs)
    assert rows(components_df) == [
        (doc_id, 196, 0, doc_id == 0) for doc_id in range(8_000)
    ]
    assert sum(compared_counts) < 3.5 * 8_000


def test_templated_pages_below_threshold_avoid_pairwise_comparison(build, monkeypatch):
    compared_counts = count_compared_sets(monkeypatch, MinHashDedup, "_confirmed")
    docs = documents(build, generate_near_duplicates(4_000, 50, 1))
    assert (
        MinHashDedup(5, 0.85, block_sets=256).components(docs).where("kept").count()
        == 4_000
    )
    assert sum(compared_counts) <= 2 * 4_000


def test_deduplicate_keeps_first_document_and_threshold_is_inclusive(build):
    words = [f"w{i}" for i in range(100_000)]
    originals = [(1, " ".join(words)), (3, " ".join(words[20_001:])), (4, "a b c d e")]
    duplicates = [(2, " ".join(words[:80_000])), (5, "A b c d"), (None, "a b c d e")]
    docs = documents(build, originals + duplicates + EDGE_CASE_ROWS)
    deduped_df = MinHashDedup(shingle_words=1, threshold=0.8).deduplicate(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text") == sort_rows(
        {*originals, *EDGE_CASE_ROWS}
    )


def test_empty_input_returns_no_rows(build):
    assert MinHashDedup().components(documents(build, [])).isEmpty()

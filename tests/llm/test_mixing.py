import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from offerlake.llm.mixing import SourceMix, cyclic_weights, named_weights
from tests.llm.corpora import get_executed_plan, with_conflicting_columns
from tests.support import rows

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def test_redistributes_excess_until_no_source_exceeds_its_cap(build):
    # In code point order, the source weights are 3, 1, 2 and 3. Z hits its cap first, then null.
    sizes = {"Z": 100, "a": 6_000, "ż": 4_000, None: 3_900}
    sources = [source for source, size in sizes.items() for _ in range(size // 2)]
    docs = build.frame(
        DOCUMENTS_SCHEMA,
        [(n, source, "two\twords") for n, source in enumerate(sources)],
    )
    mix = SourceMix(cyclic_weights(3, 1, 2), budget=1.4, max_repeats=2)
    mixed_df = mix.apply(docs)
    mixed_rows = mixed_df.collect()

    targets = {"Z": 200, "a": 11_600 / 3, "ż": 23_200 / 3, None: 7_800}
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(targets)
    sampled_sizes = Counter(row.source for row in mixed_rows for _ in range(row.size))
    assert sampled_sizes == pytest.approx(targets, rel=0.03)
    copies = Counter(row.doc_id for row in mixed_rows)
    assert all(
        int(row.rate) <= copies[row.doc_id] <= min(row.rate + 1, 2)
        for row in mixed_rows
    )
    assert "Python" not in get_executed_plan(
        mixed_df
    ) and "hashpartitioning" not in get_executed_plan(mixed_df)
    rerun_df = mix.apply(docs.repartition(5))
    assert rows(rerun_df, "doc_id", "copy") == sorted(
        (row.doc_id, row.copy) for row in mixed_rows
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_targets_and_copies_match_exact_reference_allocation(build, seed):
    rng = random.Random(seed)
    names = [*sorted(rng.sample("abcdefghXYZżé", 10)), None]
    sources = rng.choices(names, [rng.random() ** 3 + 0.01 for _ in names], k=6_000)
    docs = [(n, source, "w " * rng.randrange(12)) for n, source in enumerate(sources)]
    sizes = Counter()
    weights = dict(zip(names, cycle([3, 1, 2])))
    for _, source, text in docs:
        sizes[source] += len(text.split())

    targets, excess = dict.fromkeys(names, Fraction(0)), Fraction(3, 2) * sizes.total()
    while excess:
        below_cap = [name for name in names if targets[name] < 2 * sizes[name]]
        for name in below_cap:
            targets[name] += (
                excess * weights[name] / sum(weights[other] for other in below_cap)
            )
        excess = sum(max(targets[name] - 2 * sizes[name], 0) for name in names)
        targets = {name: min(targets[name], 2 * sizes[name]) for name in names}

    mix = SourceMix(cyclic_weights(3, 1, 2), budget=1.5, max_repeats=2)
    mixed_rows = mix.apply(build.frame(DOCUMENTS_SCHEMA, docs)).collect()
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(targets)
    copies = Counter(row.doc_id for row in mixed_rows)
    for name in names:
        base_copies, extra_prob = divmod(Fraction(targets[name]) / sizes[name], 1)
        extras = [
            copies[n] - base_copies
            for n, source in enumerate(sources)
            if source == name
        ]
        assert set(extras) <= {0, 1}
        stddev = (len(extras) * extra_prob * (1 - extra_prob)) ** 0.5
        assert abs(sum(extras) - len(extras) * extra_prob) <= 4 * stddev


def test_plan_handles_edge_case_rows_and_infeasible_budget(build):
    docs = [
        (1, "a", "w " * 300_000),
        (2, "a", None),
        (None, "b", "x"),
        (None, "b", "x"),
        (3, "wordless", " "),
        (4, None, "unweighted"),
    ]
    mix = SourceMix(
        named_weights({"a": 1, "b": 0.5, "wordless": 9}), budget=10, max_repeats=3
    )
    plan_df = mix.plan(with_conflicting_columns(build.frame(DOCUMENTS_SCHEMA, docs)))
    assert rows(
        plan_df, "doc_id", "size", "source_size", "target", "copies", "draw"
    ) == [
        (None, 1, 2, 6.0, 3, "theirs"),
        (None, 1, 2, 6.0, 3, "theirs"),
        (1, 300_000, 300_000, 900_000.0, 3, "theirs"),
        (2, 0, 300_000, 900_000.0, 3, "theirs"),
        (3, 0, 0, 0.0, 0, "theirs"),
        (4, 1, 1, 0.0, 0, "theirs"),
    ]


def test_empty_input_returns_no_rows(build):
    assert (
        SourceMix(cyclic_weights(1)).apply(build.frame(DOCUMENTS_SCHEMA, [])).isEmpty()
    )

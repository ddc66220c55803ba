"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from fractions import Fraction
from functools import partial
from itertools import combinations
from types import ModuleType

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from offerlake.llm.words import NON_WHITESPACE
from offerlake.operators.skew import join_salted, look_up
from tests.builders import Build
from tests.support import sort_rows

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an be ci do er fu ga ho in ju ka lo mé nu or pi ra só tu ż".split()

# Rows with null, empty or duplicate ids and texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\n"),
    (None, None),
    (None, "a text without an id"),
    (9004, "the same row twice over"),
    (9004, "the same row twice over"),
    (9004, "another text under that id"),
    (9005, "﻿😀 İ\x00 É é"),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row document key size draw count rank score attention kept n_words notices spans runs copy "
    "copies set set_id digest first shingles candidates secrets personal_data part turns "
    "summary keys cell party term item value vector cluster distance _hot _salt"
).split()


def documents(
    build: Build, texts: Iterable[tuple], *, clashing: bool = True
) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame, adding `CONFLICTING_COLUMNS` by default."""
    df = build.frame("doc_id long, text string", texts).repartition(3)
    return with_conflicting_columns(df) if clashing else df


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def prose(rng: random.Random, words: int) -> str:
    """Generate sentences of random words that rarely repeat."""
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        rng.choice([word] * 9 + [f"{word}.", word.title()]) for word in tokens
    )


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    tokens = prose(rng, words).split()
    return rng.choice(
        [
            " ".join(word + rng.choice("#$%&") * 3 for word in tokens),
            " ".join(f"{word.upper()}!!" for word in tokens),
            " | ".join(tokens),
            " ".join(word for word in tokens[: words // 12 + 1] for _ in range(12)),
        ]
    )


def tokenize(text: str | None, pattern: str, lower: bool = True) -> list[str]:
    return re.findall(
        pattern, (text or "").translate(_ASCII_LOWERCASE_MAP) if lower else text or ""
    )


def brute_force_near_duplicates(
    texts: list[tuple], shingle_size: int, threshold: float
) -> list[tuple]:
    """Return (id, shingle count, component id, degree) per text from all-pairs Jaccard similarity."""
    shingle_sets = []
    for _, text in texts:
        words = tokenize(text, NON_WHITESPACE)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append({tuple(words[i : i + shingle_size]) for i in starts})
    components = [{i} for i in range(len(texts))]
    degrees = [0] * len(texts)
    for (i, x), (j, y) in combinations(enumerate(shingle_sets), 2):
        if x and len(x & y) >= Fraction(str(threshold)) * len(x | y):
            degrees[i], degrees[j], merged = (
                degrees[i] + 1,
                degrees[j] + 1,
                components[i] | components[j],
            )
            for member in merged:
                components[member] = merged
    component_ids = [
        min({texts[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        zip(
            (doc_id for doc_id, _ in texts),
            map(len, shingle_sets),
            component_ids,
            degrees,
        )
    )


def generate_similar_texts(rng: random.Random) -> list[tuple]:
    """Generate near-duplicate groups, a sliding-window chain, shared passages and short texts."""

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = prose(
                rng, rng.randrange(2)
            ).split()
        return words

    texts = []
    for num_words, num_copies in ((60, 70), (200, 12), (25, 12), (90, 2)):
        base_words = prose(rng, num_words).split()
        texts += [
            " ".join(apply_random_edits(base_words, rng.randrange(4)))
            for _ in range(num_copies)
        ]
    chain_words = prose(rng, 220).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 120, 3)]
    passage = prose(rng, 50)
    texts += [f"{passage}\n{prose(rng, rng.randrange(25))}" for _ in range(40)]
    texts += [" ".join(rng.choices("aAb", k=rng.randrange(9))) for _ in range(50)]
    return [
        *zip(rng.sample(range(-50, 900), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (None, texts[0]),
    ]


def generate_near_duplicates(count: int, words: int, num_edits: int) -> list[tuple]:
    """Generate copies of a page with `num_edits` words replaced (only one in every fifth copy)."""
    rng, texts = random.Random(count), []
    for doc_id in range(count):
        tokens = [f"w{position}" for position in range(words)]
        for position in rng.sample(range(5, words - 5), num_edits if doc_id % 5 else 1):
            tokens[position] = f"x{doc_id}"
        texts.append((doc_id, " ".join(tokens)))
    return texts


def count_compared_sets(
    monkeypatch: pytest.MonkeyPatch, operator_cls: type, method_name: str
) -> list[int]:
    """Patch an operator's comparison method to record the number of sets passed to each call."""
    original_method = getattr(operator_cls, method_name)
    counts = []

    def count_and_compare(self, tiles):
        counts.append(tiles.count())
        return original_method(self, tiles)

    monkeypatch.setattr(operator_cls, method_name, count_and_compare)
    return counts


def force_salted_joins(monkeypatch: pytest.MonkeyPatch, *modules: ModuleType) -> None:
    """Patch the modules to use salted shuffle joins on small inputs, as they would at scale."""
    joins = partial(look_up, hot_keys=5), partial(join_salted, rows_per_salt=2)
    for module in modules:
        for join in joins:
            if hasattr(module, join.func.__name__):
                monkeypatch.setattr(module, join.func.__name__, join)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

import random

import pytest

from offerlake.llm import line_dedup
from offerlake.llm.line_dedup import LineDedup
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, force_salted_joins
from tests.support import sort_rows, rows


def brute_force_line_dedup(texts, dedup):
    """Deduplicate lines by comparing every run of non-blank lines with all earlier runs."""
    seen, results = set(), []
    for doc_id, text in sorted(texts):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        for first in range(len(non_blank)):
            for last in range(first, len(non_blank)):
                run = tuple(line for _, line in non_blank[first : last + 1])
                n_chars = sum(len(line) + 1 for line in run)
                if run in seen and (
                    len(run) >= dedup.min_lines or n_chars >= dedup.min_chars
                ):
                    removed |= set(range(non_blank[first][0], non_blank[last][0] + 1))
                seen.add(run)
        kept_lines = (
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results.append((doc_id, "\n".join(kept_lines), len(removed)))
    return results


@pytest.mark.parametrize("dedup", [LineDedup(), LineDedup(4, 30), LineDedup(1)])
def test_removed_lines_match_brute_force(build, dedup):
    rng = random.Random(dedup.min_lines)
    pool = [
        "",
        " \r",
        "a",
        " a\r",
        "b",
        "ż" * 7,
        *(prose(rng, n) for n in (1, 2, 3, 8, 9, 30)),
    ]
    texts = [
        (
            doc_id,
            "\n".join(
                rng.choice([*pool, prose(rng, 3)]) for _ in range(rng.randrange(14))
            ),
        )
        for doc_id in rng.sample(range(-20, 500), 150)
    ]
    deduped_df = dedup.apply(documents(build, texts))
    assert rows(
        deduped_df, "doc_id", "text", "n_removed_lines"
    ) == brute_force_line_dedup(texts, dedup)


def test_preserves_edge_case_rows_and_scans_long_texts_in_full(build):
    passage = " ".join("x" * 51)
    long_text = "\n".join(f"line {line_no}" for line_no in range(30_000))
    texts = [
        (1, f"{long_text}\n{passage}"),
        (2, f"new\n{long_text}"),
        (None, f"{passage}\nshort"),
    ]
    docs = documents(
        build, [*texts, (3, "short"), (4, "same\n" * 5_000), *EDGE_CASE_ROWS]
    )
    deduped_df = LineDedup().apply(docs)
    assert deduped_df.columns == [*docs.columns, "n_removed_lines", "removed_runs"]
    expected = [
        (*texts[0], []),
        (2, "new", [(1, 30_001)]),
        (None, "short", [(0, 1)]),
        (3, "short", []),
        (4, "same\n", [(1, 5_000)]),
        *((*row, []) for row in EDGE_CASE_ROWS),
    ]
    actual = (
        (r.doc_id, r.text, [*map(tuple, r.removed_runs)]) for r in deduped_df.collect()
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_salted_join_keeps_only_first_occurrence_of_frequent_footer(build, monkeypatch):
    force_salted_joins(monkeypatch, line_dedup)
    rng = random.Random(5)
    footer = prose(rng, 60)
    other_footers = [prose(rng, 60) for _ in range(40)]
    texts = [
        (n, f"text {n}\n{rng.choice(other_footers) if n % 3 else footer}")
        for n in range(300)
    ]
    actual = rows(
        LineDedup().apply(documents(build, texts)), "doc_id", "text", "n_removed_lines"
    )
    assert actual == brute_force_line_dedup(texts, LineDedup())
    assert [doc_id for doc_id, text, _ in actual if footer in text] == [0]


def test_empty_input_returns_no_rows(build):
    assert LineDedup().apply(documents(build, [])).isEmpty()

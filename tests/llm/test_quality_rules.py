import random
import re
from collections import Counter

import numpy as np

from offerlake.llm.isolation_forest import IsolationForest
from offerlake.llm.quality_rules import (
    QualityRules,
    calibrate_threshold,
    compute_rule_counts,
)
from offerlake.llm.words import NON_WHITESPACE
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
    tokenize,
)
from tests.support import sort_rows, rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_rule_counts_match_python_reference(build):
    def compute_expected(text):
        words = tokenize(text, NON_WHITESPACE, lower=False)
        lines = [
            line for line in (text or "").split("\n") if re.search(NON_WHITESPACE, line)
        ]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated = {
            i + k
            for i, gram in enumerate(trigrams)
            if counts[gram] > 1
            for k in range(3)
        }
        symbols = len(re.findall("[#*$%&|<>]", text or ""))
        return (
            len(words),
            len("".join(words)),
            symbols,
            len(lines) - len(set(lines)),
            len(repeated),
        )

    rng = random.Random(1)
    tokens = ["a ", "a ", "A ", "😀 ", "\n", "\n", "\r", "#|", " ", "\x1c"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(500)]
    texts = [*enumerate([*texts, prose(rng, 200_000) + " x y z" * 2]), *EDGE_CASE_ROWS]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = rows(compute_rule_counts(documents(build, texts)), *columns)
    assert actual == sort_rows(
        (doc_id, *compute_expected(text)) for doc_id, text in texts
    )


def test_drops_unlabelled_junk_and_keeps_prose(build):
    rng = random.Random(2)
    quality = [int(doc_id % 8 > 0) for doc_id in range(1500)]
    generators = (prose if is_good else junk for is_good in quality)
    texts = list(
        enumerate(generate(rng, rng.randrange(60, 200)) for generate in generators)
    )
    labels = build.frame(
        LABELS_SCHEMA, [*enumerate(quality[:900]), (None, 0), (1, None), (1, 1)]
    )
    docs = documents(build, texts + EDGE_CASE_ROWS)
    scored = QualityRules().judge(docs, with_conflicting_columns(labels)).collect()

    held_out = [row for row in scored if row.doc_id in range(900, 1500)]
    assert np.mean([row.kept for row in held_out if quality[row.doc_id]]) > 0.98
    assert np.mean([row.kept for row in held_out if not quality[row.doc_id]]) < 0.05
    train_rows = [
        row for row in scored if row.doc_id in range(900) and not row.base_failed
    ]

    def count_errors(threshold):
        return sum(
            (row.anomaly <= threshold) != quality[row.doc_id] for row in train_rows
        )

    assert count_errors(scored[0].threshold) == min(
        count_errors(row.anomaly) for row in train_rows
    )
    assert all(row.kept == (row.anomaly <= row.threshold) for row in train_rows)
    unlabelled_df = QualityRules().judge(docs, build.frame(LABELS_SCHEMA, []))
    assert rows(unlabelled_df, "doc_id", "anomaly") == sort_rows(
        (r.doc_id, r.anomaly) for r in scored
    )
    edge_cases = [row for row in scored if row.doc_id not in range(1500)]
    assert [(row.base_failed, row.kept) for row in edge_cases] == [(True, False)] * len(
        EDGE_CASE_ROWS
    )


def test_applies_only_base_rules_without_labels(build):
    def make_text(n_unique, n_repeated):
        return " ".join([*map(str, range(n_unique)), *["again"] * n_repeated])

    docs = documents(
        build,
        enumerate(
            [make_text(49, 0), make_text(50, 0), make_text(25, 25), make_text(25, 26)]
        ),
    )
    empty_labels = build.frame(LABELS_SCHEMA, [])
    result_df = QualityRules().judge(docs, empty_labels)
    assert rows(result_df, "doc_id", "kept") == list(
        enumerate([False, True, True, False])
    )
    assert QualityRules().judge(documents(build, []), empty_labels).isEmpty()


def test_calibration_minimizes_errors_and_prefers_higher_threshold_on_tie(build):
    def calibrate(*scored):
        return calibrate_threshold(build.frame("anomaly double, quality int", scored))

    assert calibrate((0.25, 1), (0.375, 0), (0.5, 1), (0.75, 0)) == 0.625
    assert calibrate((0.5, 1), (0.5, 0)) == 1.0


def test_outliers_have_higher_anomaly_scores():
    points = np.random.default_rng(3).normal(size=(2000, 3))
    forest = IsolationForest.grow(points, trees=100, rows_per_tree=256, seed=0)
    inlier, borderline, outlier = forest.anomaly(
        np.array([[0, 0, 0], [2, 0, 2], [6, -6, 6]])
    )
    assert inlier < 0.45 < borderline < 0.7 < outlier
    constant_forest = IsolationForest.grow(
        np.ones((9, 3)), trees=5, rows_per_tree=256, seed=0
    )
    assert constant_forest.anomaly(np.ones((1, 3))).tolist() == [0.5]


def test_anomaly_scores_match_recursive_tree_traversal():
    points = np.random.default_rng(4).normal(size=(50, 4)).round(1)
    forest = IsolationForest.grow(points, trees=40, rows_per_tree=50, seed=0)

    def avg_path_length(count):
        return 2 * sum(1 / n for n in range(1, count)) - 2 * (count - 1) / count

    def path_length(point, tree, node, node_points):
        feature = forest.feature[tree, node]
        split_value = forest.cut[tree, node]
        if np.isinf(split_value):
            return avg_path_length(len(node_points))
        is_right = point[feature] > split_value
        child_points = node_points[(node_points[:, feature] > split_value) == is_right]
        return 1 + path_length(point, tree, 2 * node + 1 + is_right, child_points)

    lengths = [
        np.mean([path_length(x, tree, 0, points) for tree in range(40)])
        for x in points * 2
    ]
    assert np.allclose(
        forest.anomaly(points * 2), 2 ** -(np.array(lengths) / avg_path_length(50))
    )
    split_counts = np.bincount(forest.feature[np.isfinite(forest.cut)])
    assert split_counts.min() > 0.8 * split_counts.mean()

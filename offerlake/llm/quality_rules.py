"""Quality filtering with two fixed-threshold rules and an isolation forest over text statistics.

Texts are scanned once to compute their counts. All later steps use only those counts.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, expr, greatest, lit, xxhash64

from offerlake.llm.documents import resolve_quality_labels, text_or_empty
from offerlake.llm.isolation_forest import IsolationForest
from offerlake.llm.words import NON_WHITESPACE, TokenizedTexts, iter_text_chunks
from offerlake.sources.scratch import materialize

# Byte values included in each count. A UTF-8 code point has exactly one byte outside 0x80-0xBF.
_COUNTED_BYTES = {
    "word_chars": bytes(
        b for b in range(256) if b >> 6 != 2 and chr(b) not in string.whitespace
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
}
COUNT_COLUMNS = ("n_words", *_COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words")

# Isolation forest features. Using ratios keeps length alone from making a document an anomaly.
RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}
# Rounding scores to this many decimals limits their histogram to 10,001 rows.
_SCORE_DECIMALS = 4


@dataclass(frozen=True)
class QualityRules:
    """Quality filter configured with rule thresholds and isolation forest hyperparameters.

    The forest is trained without labels on a hash-based sample of at most `max_training_rows`
    documents that pass the base rules. The anomaly threshold is calibrated on all labelled
    documents that pass those rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 200
    rows_per_tree: int = 256
    max_training_rows: int = 16_384
    seed: int = 0

    def judge(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return `compute_rule_counts` plus `base_failed`, `anomaly`, `threshold` and `kept`.

        Documents that are too short (including null or empty texts) or too repetitive fail the base
        rules. The rest are kept unless their anomaly score exceeds the threshold that best
        separates their `labels` (`doc_id`, `quality`: 1 good, 0 bad). The threshold is 1 if no
        cutoff beats keeping them all, for example when there are no labels. Duplicate rows get the
        same result, and rows with a null ID are unlabelled. Texts are never truncated, other
        columns are ignored, and empty input produces empty output.
        """
        base_failed = expr(
            f"n_words < {self.min_words} OR "
            f"100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        )
        counts = materialize(
            compute_rule_counts(docs).withColumn("base_failed", base_failed)
        )
        passing_docs = counts.where("NOT base_failed")
        labelled = materialize(
            passing_docs.join(resolve_quality_labels(labels), "doc_id")
        )
        anomaly_score = _anomaly_score(self._grow(passing_docs))
        threshold = calibrate_threshold(
            labelled.select(anomaly_score.alias("anomaly"), "quality")
        )
        scored = counts.withColumns(
            {"anomaly": anomaly_score, "threshold": lit(threshold)}
        )
        return scored.withColumn(
            "kept", expr("NOT base_failed AND anomaly <= threshold")
        )

    def _grow(self, passing_docs: DataFrame) -> IsolationForest:
        rank = xxhash64("doc_id", *COUNT_COLUMNS, lit(self.seed))
        features = passing_docs.select(
            rank.alias("rank"), _feature_vector().alias("point")
        )
        sample = (
            features.orderBy("rank", "point").limit(self.max_training_rows).toArrow()
        )
        matrix = _to_matrix(sample["point"].combine_chunks())
        return IsolationForest.grow(matrix, self.trees, self.rows_per_tree, self.seed)


def compute_rule_counts(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `COUNT_COLUMNS` for each row's full text, ignoring other columns.

    Words are split on ASCII whitespace. `n_lines` counts non-blank lines, and `n_dup_lines` counts
    those that duplicate an earlier line. `n_repeat_words` counts words in trigrams that occur more
    than once in the text.
    """

    @arrow_udf(f"struct<{', '.join(f'{name}:long' for name in COUNT_COLUMNS)}>")
    def compute_counts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_count_chunk(chunk) for chunk in iter_text_chunks(texts)]
        )

    return docs.select(
        "doc_id", compute_counts(text_or_empty()).alias("counts")
    ).select("doc_id", "counts.*")


def calibrate_threshold(scored: DataFrame) -> float:
    """Return the `anomaly` threshold that minimizes misclassifications, midway between scores."""
    gain_if_kept = F.sum(2 * col("quality") - 1)
    histogram = sorted(scored.groupBy("anomaly").agg(gain_if_kept).collect())
    scores = [0.0, *(score for score, _ in histogram)]
    cumulative_gains = np.cumsum([0, *(gain for _, gain in histogram)])
    best_idx = int(np.flatnonzero(cumulative_gains == cumulative_gains.max())[-1])
    return (
        1.0
        if best_idx == len(histogram)
        else (scores[best_idx] + scores[best_idx + 1]) / 2
    )


def _count_chunk(texts: list[bytes]) -> pa.StructArray:
    words = TokenizedTexts(texts, NON_WHITESPACE)
    byte_counts = words.byte_counts(words.text_starts)
    lines_per_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    columns = [
        words.counts,
        *(
            byte_counts[:, list(byte_values)].sum(axis=1)
            for byte_values in _COUNTED_BYTES.values()
        ),
        [len(lines) for lines in lines_per_doc],
        [len(lines) - len(set(lines)) for lines in lines_per_doc],
        np.bincount(words.owner[words.in_repeated_window(3)], minlength=len(texts)),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(c, pa.int64()) for c in columns], COUNT_COLUMNS
    )


def _feature_vector() -> Column:
    return array(*(col(a) / greatest(b, lit(1)) for a, b in RATIO_FEATURES.values()))


def _to_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(RATIO_FEATURES))


def _anomaly_score(forest: IsolationForest) -> Column:
    @arrow_udf("double")
    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(_to_matrix(features)).round(_SCORE_DECIMALS))

    return score_batch(_feature_vector())

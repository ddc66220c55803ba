"""Document quality classifier using attention-based multiple-instance learning.

Each document is a bag of passages with a single document-level label. The model learns which
passages determine the label, so one low-quality passage is not averaged out in a long text. It is
trained on a bounded sample of labelled documents. Inference covers every passage, with no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, size, xxhash64

from offerlake.llm.attention import GatedAttention, TrainingConfig
from offerlake.llm.documents import (
    pack_rows,
    resolve_quality_labels,
    unpack_rows,
    text_or_empty,
)
from offerlake.llm.words import (
    NON_WHITESPACE,
    TokenizedTexts,
    is_repeated,
    offsets,
    iter_text_chunks,
)
from offerlake.sources.scratch import materialize

PASSAGE_WORDS = 64
WORD_BUCKETS = 64
MAX_WORD_LENGTH = 16

# Character classes used as passage features. All remaining bytes fall into one extra class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
)
_CHAR_CLASSES += tuple(string.punctuation)
_CHAR_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _CHAR_CLASSES] for byte in range(256)]
)
_CHAR_CLASS_MATRIX = np.column_stack(
    [_CHAR_CLASS_MATRIX, ~_CHAR_CLASS_MATRIX.any(axis=1)]
).astype(np.float64)
NUM_FEATURES = _CHAR_CLASS_MATRIX.shape[1] + MAX_WORD_LENGTH + WORD_BUCKETS + 3


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model whose scores depend only on the document text."""

    network: GatedAttention

    @staticmethod
    def fit(
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 6_000,
        max_passages: int = 80_000,
        config: TrainingConfig = TrainingConfig(),
    ) -> QualityClassifier:
        """Train on the texts in `docs` and their `labels` (`doc_id`, `quality`: 1 good, 0 bad).

        Samples up to `max_documents` whole labelled documents in ID hash order, skipping any that
        would push the total above `max_passages`. These limits bound the data collected to the
        driver. Null IDs and labels are ignored. With no labelled documents, all scores are 0.5.
        """
        matched_labels = resolve_quality_labels(labels).join(
            docs.select("doc_id"), "doc_id", "semi"
        )
        ranked_labels = matched_labels.withColumn(
            "rank", xxhash64("doc_id", lit(config.seed))
        )
        sampled_labels = broadcast(ranked_labels.orderBy("rank").limit(max_documents))
        texts = docs.select("doc_id", text_or_empty().alias("text")).join(
            sampled_labels, "doc_id"
        )
        encoded = arrow_udf(_encode_to_arrow, "array<float>")("text").alias("x")
        bags = texts.select("rank", xxhash64("text").alias("tie"), "quality", encoded)
        bags = materialize(bags)

        remaining_capacity = max_passages * NUM_FEATURES
        skipped_ranks = []
        for rank, values in sorted(
            bags.groupBy("rank").agg(F.sum(size("x"))).collect()
        ):
            if values <= remaining_capacity:
                remaining_capacity -= values
            else:
                skipped_ranks.append(rank)
        sample = bags.where(~col("rank").isin(skipped_ranks)).toArrow()
        sample = sample.sort_by([("rank", "ascending"), ("tie", "ascending")])
        values = sample["x"].combine_chunks()
        features = values.flatten().to_numpy().reshape(-1, NUM_FEATURES)
        bag_sizes = values.value_lengths().to_numpy() // NUM_FEATURES
        return QualityClassifier(
            config.fit(features, bag_sizes, sample["quality"].to_numpy())
        )

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Return `docs` with the `score` and `attention` columns added or replaced.

        `score` is the probability of label 1, and `attention` lists the passage weights in order.
        Rows are scored independently and in full, so duplicate rows and null IDs need no special
        handling. A null or empty text counts as one empty passage, and empty input produces empty
        output.
        """
        network = self.network
        output_cols = ["score", "attention"]

        def predict_chunk(texts: list[bytes]) -> pa.StructArray:
            features, bag_sizes = encode_passages(texts)
            result = network.forward(features, bag_sizes)
            attention = pa.ListArray.from_arrays(
                offsets(bag_sizes), result.attention.round(9)
            )
            return pa.StructArray.from_arrays(
                [result.score.round(9), attention], output_cols
            )

        @arrow_udf("struct<score:double, attention:array<double>>")
        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [predict_chunk(chunk) for chunk in iter_text_chunks(texts)]
            )

        scored = docs.withColumn("score", predict(text_or_empty()))
        return scored.withColumns({name: col("score")[name] for name in output_cols})

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows of `docs` that score at least `min_score`, unchanged."""
        scored = self.with_scores(pack_rows(docs, text=col("text")))
        return unpack_rows(scored.where(col("score") >= min_score))


def encode_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of up to `PASSAGE_WORDS` words. The features are the
    distributions of character classes, word lengths and hashed words, the fraction of words
    repeated within the passage, the fraction in trigrams repeated within the text, and the
    normalized passage length.
    """
    words = TokenizedTexts(texts, NON_WHITESPACE)
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    bag_offsets = offsets(bag_sizes)
    n_passages = int(bag_sizes.sum())
    doc_idx = words.owner
    passage_idx = (
        bag_offsets[doc_idx]
        + words.position * bag_sizes[doc_idx] // words.counts[doc_idx]
    )
    n_words = np.bincount(passage_idx, minlength=n_passages)
    byte_offsets = np.append(words.starts, 0)[offsets(n_words)]
    byte_offsets[bag_offsets] = words.text_starts

    def compute_frequencies(values: np.ndarray, n_bins: int) -> np.ndarray:
        counts = np.bincount(
            passage_idx * n_bins + values, minlength=n_passages * n_bins
        )
        return counts.reshape(n_passages, n_bins) / np.maximum(n_words, 1)[:, None]

    features = [
        np.sqrt(
            words.byte_counts(byte_offsets)
            @ _CHAR_CLASS_MATRIX
            / np.diff(byte_offsets)[:, None]
        ),
        compute_frequencies(
            np.minimum(words.ends - words.starts, MAX_WORD_LENGTH) - 1, MAX_WORD_LENGTH
        ),
        compute_frequencies((words.hashes % WORD_BUCKETS).view(np.int64), WORD_BUCKETS),
        compute_frequencies(is_repeated(words.hashes, passage_idx), 2)[:, 1],
        compute_frequencies(words.in_repeated_window(3), 2)[:, 1],
        n_words / PASSAGE_WORDS,
    ]
    return np.column_stack(features).astype(np.float32), bag_sizes


def _encode_to_arrow(texts: pa.Array) -> pa.Array:
    encoded = (encode_passages(chunk) for chunk in iter_text_chunks(texts))
    return pa.concat_arrays(
        [
            pa.ListArray.from_arrays(offsets(bag_sizes * NUM_FEATURES), x.ravel())
            for x, bag_sizes in encoded
        ]
    )

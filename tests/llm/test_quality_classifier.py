import random
from unittest import mock

import numpy as np
import pytest

from offerlake.llm.attention import TrainingConfig
from offerlake.llm.quality_classifier import (
    PASSAGE_WORDS,
    QualityClassifier,
    encode_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id long, quality int"
QUALITY_LABELS = [int(doc_id % 4 > 0) for doc_id in range(900)]


@pytest.fixture(scope="module")
def texts():
    """Generate prose documents, with junk only at the end of the low-quality ones."""
    rng = random.Random(1)
    return [
        (
            doc_id,
            f"{prose(rng, rng.randrange(500))} {(prose if is_good else junk)(rng, 70)}",
        )
        for doc_id, is_good in enumerate(QUALITY_LABELS)
    ]


@pytest.fixture(scope="module")
def labels(build):
    edge_cases = [(None, 0), (1, None), (1, 1), (12345, 0)]
    return with_conflicting_columns(
        build.frame(LABELS_SCHEMA, [*enumerate(QUALITY_LABELS[:600]), *edge_cases])
    )


@pytest.fixture(scope="module")
def classifier(build, texts, labels):
    return QualityClassifier.fit(documents(build, texts + EDGE_CASE_ROWS), labels)


def test_classifies_held_out_documents_and_attends_to_junk_passages(
    build, texts, classifier
):
    scored = classifier.with_scores(documents(build, texts[600:])).collect()
    assert (
        np.mean([(row.score >= 0.5) == QUALITY_LABELS[row.doc_id] for row in scored])
        > 0.98
    )
    long_negatives = [
        r.attention
        for r in scored
        if not QUALITY_LABELS[r.doc_id] and len(r.attention) > 6
    ]
    assert np.mean([sum(attention[-3:]) for attention in long_negatives]) > 0.8


def test_scores_match_per_passage_reference(build, texts, classifier):
    network = classifier.network

    def sigmoid(logits):
        return 1 / (1 + np.exp(-logits))

    for row in classifier.with_scores(
        documents(build, texts[600:660] + EDGE_CASE_ROWS)
    ).collect():
        passages, _ = encode_passages([(row.text or "").encode()])
        hidden = [
            np.tanh(passage @ network.encoder + network.encoder_bias)
            for passage in passages
        ]
        gated = (
            np.tanh(h @ network.content) * sigmoid(h @ network.gate) for h in hidden
        )
        weights = [np.exp(units @ network.attention) for units in gated]
        attention = [weight / sum(weights) for weight in weights]
        pooled = sum(weight * h for weight, h in zip(attention, hidden))
        (score,) = sigmoid(pooled @ network.output + network.output_bias)
        assert [row.score, *row.attention] == pytest.approx(
            [score, *attention], abs=1e-8
        )


def test_scores_long_text_without_truncation(build, classifier):
    rng = random.Random(2)
    long_text = prose(rng, 100_000)
    docs = documents(build, [(1, long_text), (2, f"{long_text} {junk(rng, 10_000)}")])
    filtered_df = classifier.keep_good(docs)
    assert filtered_df.columns == docs.columns and rows(
        filtered_df, "doc_id", "score"
    ) == [(1, "theirs")]


def test_scores_are_deterministic_and_depend_only_on_text(
    build, texts, labels, classifier
):
    retrained = QualityClassifier.fit(
        documents(build, texts[::-1]).repartition(7), labels
    )
    sample = [*texts[:20], *EDGE_CASE_ROWS]
    renumbered_df = documents(build, [(0, text) for _, text in sample])
    scores = rows(classifier.with_scores(documents(build, sample)), "text", "score")
    assert rows(retrained.with_scores(renumbered_df), "text", "score") == scores
    assert len(scores) == len(sample) and all(0 <= score <= 1 for _, score in scores)


def test_training_sample_respects_size_limits(build, texts, labels):
    mock_config = mock.Mock(seed=0)
    QualityClassifier.fit(documents(build, texts), labels, 50, 120, mock_config)
    passages, sizes, _ = mock_config.fit.call_args.args
    assert 110 < len(passages) == sizes.sum() <= 120 and len(sizes) <= 50


def test_scores_default_to_one_half_without_labels(build):
    empty_df = documents(build, [])
    untrained = QualityClassifier.fit(empty_df, build.frame(LABELS_SCHEMA, []))
    assert rows(untrained.with_scores(documents(build, [(1, "a")])), "score") == [
        (0.5,)
    ]
    assert untrained.with_scores(empty_df).isEmpty()


def test_passage_encoding_is_independent_of_batching():
    texts = [b"", b"w " * (PASSAGE_WORDS + 1), b" \n", "Ż #1".encode(), b""]
    batched, sizes = encode_passages(texts)
    assert sizes.tolist() == [1, 2, 1, 1, 1]
    assert np.array_equal(
        batched, np.vstack([encode_passages([text])[0] for text in texts])
    )


def test_gradient_matches_finite_differences():
    instances = np.random.default_rng(3).normal(size=(9, 4))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])
    model = TrainingConfig(hidden=3, attention_units=2, steps=5).fit(
        instances, sizes, labels
    )

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - model.forward(instances, sizes).score)
        ).mean()

    for weights, grads in zip(
        model, model.gradient(instances, sizes, labels), strict=True
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grads[index], abs=1e-6
            )
            weights[index] -= 1e-7

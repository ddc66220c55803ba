"""Gated attention pooling over bags of instances, based on Ilse, Tomczak and Welling (ICML 2018).

Bags are represented as a single matrix with one row per instance, plus an array of bag sizes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from offerlake.llm.words import enumerate_runs, offsets


class ForwardPass(NamedTuple):
    """Intermediate activations of a forward pass and the final `score` for each bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


class GatedAttention(NamedTuple):
    """Model weights for the instance encoder, gated attention layer and logistic output layer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> ForwardPass:
        """Run a forward pass to score the bags. Each bag must have at least one instance."""
        bag_offsets = offsets(bag_sizes)[:-1]
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.attention
        exp_logits = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, bag_offsets), bag_sizes)
        )
        attention = exp_logits / np.repeat(
            np.add.reduceat(exp_logits, bag_offsets), bag_sizes
        )
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_offsets)
        score = _sigmoid(pooled @ self.output + self.output_bias)
        return ForwardPass(encoded, content, gate, attention, pooled, score)

    def gradient(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> tuple:
        """Return the gradient of the mean bag cross-entropy for each parameter, in field order."""
        encoded, content, gate, attention, pooled, score = self.forward(
            instances, bag_sizes
        )
        grad_output = (score - labels) / len(labels)
        grad_pooled = np.repeat(np.outer(grad_output, self.output), bag_sizes, axis=0)
        centered = encoded - np.repeat(pooled, bag_sizes, axis=0)
        grad_logits = attention * (grad_pooled * centered).sum(axis=1)
        grad_gated = np.outer(grad_logits, self.attention)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_via_attention = grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_encoder = (attention[:, None] * grad_pooled + grad_via_attention) * (
            1 - encoded**2
        )
        return (
            instances.T @ grad_encoder,
            grad_encoder.sum(axis=0),
            encoded.T @ grad_content,
            encoded.T @ grad_gate,
            (content * gate).T @ grad_logits,
            pooled.T @ grad_output,
            grad_output.sum(keepdims=True),
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and hyperparameters for Adam with decoupled weight decay (AdamW)."""

    hidden: int = 24
    attention_units: int = 12
    steps: int = 500
    batch_bags: int = 96
    rate: float = 0.02
    decay: float = 0.1
    seed: int = 0

    def fit(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Train on one 0/1 label per bag. With no training bags, the model always scores 0.5."""
        rng = np.random.default_rng(self.seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        model = GatedAttention(
            init_weights(instances.shape[1], self.hidden),
            np.zeros(self.hidden),
            init_weights(self.hidden, self.attention_units),
            init_weights(self.hidden, self.attention_units),
            init_weights(self.attention_units),
            np.zeros(self.hidden),
            np.zeros(1),
        )
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in model] for _ in range(2)
        )
        bag_offsets = offsets(bag_sizes)
        for step in range(1, self.steps + 1 if len(bag_sizes) else 0):
            batch = rng.integers(len(bag_sizes), size=self.batch_bags)
            bag_index, position = enumerate_runs(bag_sizes[batch])
            grads = model.gradient(
                instances[bag_offsets[batch[bag_index]] + position],
                bag_sizes[batch],
                labels[batch],
            )
            learning_rate = self.rate * (1 - (step - 1) / self.steps)
            for weights, grad, first_moment, second_moment in zip(
                model, grads, first_moments, second_moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                denom = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
                weights -= learning_rate * (
                    first_moment / (1 - 0.9**step) / denom + self.decay * weights
                )
        return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2

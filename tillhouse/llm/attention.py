"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Labels are at the bag level. Each instance is encoded, the encodings are pooled per bag with an
attention-weighted mean, and the result is scored. Bags are the rows of a ragged array and must be non-empty.
"""

from typing import NamedTuple, Self

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, row_indices, concat_ranges

_ENCODING_SIZE, _ATTENTION_SIZE = 24, 12
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_PENALTY = 2e-3
# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_FIRST_DECAY, _SECOND_DECAY = 0.9, 0.999


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance; the last two are per bag."""

    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """Weights and biases of the gated attention network."""

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    output: np.ndarray
    encoder_bias: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, rng: np.random.Generator) -> Self:
        """Initialize a network with a zero output layer, so every bag scores 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        return cls(
            init_weights(num_features, _ENCODING_SIZE),
            init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
            init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
            init_weights(_ATTENTION_SIZE),
            np.zeros(_ENCODING_SIZE),
            np.zeros(_ENCODING_SIZE),
            np.zeros(1),
        )

    def forward(self, instances: np.ndarray, offsets: np.ndarray) -> Activations:
        bag_indices = row_indices(offsets)
        starts = offsets[:-1]
        encodings = np.tanh(instances @ self.encoder + self.encoder_bias)
        contents = np.tanh(encodings @ self.content)
        gates = _sigmoid(encodings @ self.gate)
        attention_logits = (contents * gates) @ self.focus
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, starts)[bag_indices]
        )
        attention /= np.add.reduceat(attention, starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * encodings, starts)
        scores = _sigmoid(pooled @ self.output + self.output_bias)
        return Activations(encodings, contents, gates, attention, pooled, scores)

    def gradient(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Compute the gradient of the mean cross-entropy loss over bags with respect to each parameter."""
        bag_indices = row_indices(offsets)
        encodings, contents, gates, attention, pooled, scores = self.forward(
            instances, offsets
        )
        grad_logits = (scores - labels) / len(labels)
        grad_attention_logits = (
            attention
            * grad_logits[bag_indices]
            * ((encodings - pooled[bag_indices]) @ self.output)
        )
        grad_gated = np.outer(grad_attention_logits, self.focus)
        grad_content = grad_gated * gates * (1 - contents**2)
        grad_gate = grad_gated * contents * gates * (1 - gates)
        grad_encodings = np.outer(attention * grad_logits[bag_indices], self.output)
        grad_encodings += grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_encoder_preact = grad_encodings * (1 - encodings**2)
        return type(self)(
            instances.T @ grad_encoder_preact,
            encodings.T @ grad_content,
            encodings.T @ grad_gate,
            grad_attention_logits @ (contents * gates),
            grad_logits @ pooled,
            grad_encoder_preact.sum(axis=0),
            grad_logits.sum(keepdims=True),
        )


def fit_attention(
    instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray, num_steps: int
) -> GatedAttention:
    """Train with Adam on random mini-batches of bags. A fixed seed makes training deterministic."""
    rng = np.random.default_rng(0)
    network = GatedAttention.untrained(instances.shape[1], rng)
    if not len(labels):
        return network
    feature_means = instances.mean(axis=0, dtype=np.float64)
    bag_sizes = np.diff(offsets)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, num_steps + 1):
        sampled_bags = rng.integers(len(labels), size=_BAGS_PER_STEP)
        batch = (
            instances[concat_ranges(offsets[sampled_bags], bag_sizes[sampled_bags])]
            - feature_means
        )
        grads = network.gradient(
            batch, lengths_to_offsets(bag_sizes[sampled_bags]), labels[sampled_bags]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (num_steps + 1))
            * (1 - _SECOND_DECAY**step) ** 0.5
            / (1 - _FIRST_DECAY**step)
        )
        for name, weights, grad, (first_moment, second_moment) in zip(
            network._fields, network, grads, moments, strict=True
        ):
            if not name.endswith("bias"):
                grad += _WEIGHT_PENALTY * weights
            first_moment += (1 - _FIRST_DECAY) * (grad - first_moment)
            second_moment += (1 - _SECOND_DECAY) * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network._replace(
        encoder_bias=network.encoder_bias - feature_means @ network.encoder
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)

"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Labels apply to bags rather than individual instances. Each instance is encoded, the encodings are pooled using learned
attention weights, and the pooled representation is scored.
"""

from typing import NamedTuple, Self

import numpy as np

from gaugelake.llm.text import counts_to_offsets, counts_to_group_ids, ranges


class ForwardActivations(NamedTuple):
    """Activations from one forward pass. The first four fields are per instance and the rest are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class GatedAttention(NamedTuple):
    """Model weights. Methods take the instances of all bags stacked as rows, plus each bag's size (at least 1)."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    query: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, n_features: int, n_hidden: int = 32, n_attention: int = 16, seed: int = 0
    ) -> Self:
        """Initialize an untrained model, which scores every bag 0.5."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        attention = (
            init_weights(n_hidden, n_attention),
            init_weights(n_hidden, n_attention),
            init_weights(n_attention),
        )
        return cls(
            init_weights(n_features, n_hidden),
            np.zeros(n_hidden),
            *attention,
            np.zeros(n_hidden),
            np.zeros(1)
        )

    def forward(
        self, instances: np.ndarray, bag_sizes: np.ndarray
    ) -> ForwardActivations:
        offsets = counts_to_offsets(bag_sizes)[:-1]
        bag_ids = counts_to_group_ids(bag_sizes)
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        attention_logits = (content * gate) @ self.query
        attention = np.exp(
            attention_logits - np.maximum.reduceat(attention_logits, offsets)[bag_ids]
        )
        attention /= np.add.reduceat(attention, offsets)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        return ForwardActivations(
            encoded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ self.output + self.output_bias),
        )

    def gradient(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Compute the gradient of the mean log loss over the bags."""
        activations = self.forward(instances, bag_sizes)
        bag_ids = counts_to_group_ids(bag_sizes)
        d_logit = (activations.scores - labels) / len(labels)
        d_pooled = np.outer(d_logit, self.output)[bag_ids]
        d_attention_logits = activations.attention * (
            d_pooled * (activations.encoded - activations.pooled[bag_ids])
        ).sum(axis=1)
        d_gated = np.outer(d_attention_logits, self.query)
        d_content = d_gated * activations.gate * (1 - activations.content**2)
        d_gate = (
            d_gated * activations.content * activations.gate * (1 - activations.gate)
        )
        d_encoded = (
            activations.attention[:, None] * d_pooled
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_encoder = d_encoded * (1 - activations.encoded**2)
        return type(self)(
            encoder=instances.T @ d_encoder,
            encoder_bias=d_encoder.sum(axis=0),
            content=activations.encoded.T @ d_content,
            gate=activations.encoded.T @ d_gate,
            query=(activations.content * activations.gate).T @ d_attention_logits,
            output=activations.pooled.T @ d_logit,
            output_bias=d_logit.sum(keepdims=True),
        )

    def trained(
        self,
        instances: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        n_steps: int = 400,
        batch_size: int = 48,
        learning_rate: float = 0.01,
        weight_decay: float = 1e-3,
    ) -> Self:
        """Return a copy of the model trained with Adam, L2 regularization and a linearly decaying learning rate."""
        rng = np.random.default_rng(0)
        offsets = counts_to_offsets(bag_sizes)
        model = type(self)(*map(np.copy, self))
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in model] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            bag_ids = rng.choice(
                len(bag_sizes), min(batch_size, len(bag_sizes)), replace=False
            )
            grads = model.gradient(
                instances[ranges(offsets[bag_ids], bag_sizes[bag_ids])],
                bag_sizes[bag_ids],
                labels[bag_ids],
            )
            step_size = (
                learning_rate
                * (1 - step / (n_steps + 1))
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for weights, grad, first_moment, second_moment in zip(
                model, grads, first_moments, second_moments
            ):
                grad += weight_decay * weights
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return model

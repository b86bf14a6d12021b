"""A bidirectional GRU that classifies every byte of a sequence.

Arrays have shape (step, direction, unit, sequence), so one NumPy call advances both directions of
hundreds of sequences. Direction 1 reads the bytes in reverse.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Token used to pad sequences to a common length.
PADDING = 256
EMBEDDING_SIZE = 7
# Added at padding positions to saturate the update gate, leaving the hidden state unchanged.
_GATE_SATURATION = 40.0
_DIRECTIONS = np.arange(2)[:, None]


class _ForwardCache(NamedTuple):
    """Per-step activations from the forward pass."""

    inputs: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposed: np.ndarray
    state: np.ndarray


class ByteGru(NamedTuple):
    """Model weights. Gate matrix rows are ordered: update gate, reset gate, candidate state."""

    embedding: np.ndarray
    input_weights: np.ndarray
    state_weights: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, n_classes: int, units: int, rng: np.random.Generator) -> ByteGru:
        """Initialise small random weights. Gates have no biases as the embedding can learn them."""
        embedding = rng.standard_normal((PADDING + 1, EMBEDDING_SIZE), np.float32)
        shapes = [
            (2, 3 * units, EMBEDDING_SIZE),
            (2, 3 * units, units),
            (2, n_classes, units),
        ]
        weights = [
            rng.standard_normal(shape, np.float32) / shape[2] ** 0.5 for shape in shapes
        ]
        return cls(embedding, *weights, np.zeros((n_classes, 1), np.float32))

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return (step, class, sequence) probabilities for tokens of shape (step, sequence)."""
        logits = np.stack(
            [self.output_weights @ step.state for step in self._run(tokens)]
        )
        return self._softmax(logits)

    def loss_and_gradient(
        self, tokens: np.ndarray, labels: np.ndarray
    ) -> tuple[float, ByteGru]:
        """Compute mean per-byte cross-entropy and its gradient by backpropagation through time."""
        cache = _ForwardCache(*map(np.stack, zip(*self._run(tokens), strict=True)))
        weights = ((tokens != PADDING) / (tokens != PADDING).sum()).astype(
            cache.state.dtype
        )
        d_logits = self._softmax(self.output_weights @ cache.state)
        label_idx = (slice(None), labels, np.arange(len(labels)))
        loss = -float((np.log(d_logits[label_idx] + 1e-30) * weights).sum())
        d_logits[label_idx] -= 1
        d_logits = _stack_bidirectional(d_logits * weights[:, None])

        units = self.state_weights.shape[2]
        prev_state = np.concatenate([np.zeros_like(cache.state[:1]), cache.state[:-1]])
        update = cache.gates[:, :, :units]
        reset = cache.gates[:, :, units:]
        # Derivatives of each step's hidden state with respect to its three pre-activations.
        d_candidate = (1 - update) * (1 - cache.proposed**2)
        d_update = (prev_state - cache.proposed) * update * (1 - update)
        d_reset = d_candidate * cache.recalled * reset * (1 - reset)
        d_input_proj = np.stack([d_update, d_reset, d_candidate], axis=2)
        d_state_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=2)

        d_state = self.output_weights.mT @ d_logits
        for step in range(len(tokens) - 1, 0, -1):
            d_gates = (d_state_proj[step] * d_state[step, :, None]).reshape(
                2, 3 * units, -1
            )
            d_state[step - 1] += (
                d_state[step] * update[step] + self.state_weights.mT @ d_gates
            )
        flat_shape = (len(tokens), 2, 3 * units, -1)
        d_input_proj = (d_input_proj * d_state[:, :, None]).reshape(flat_shape)
        d_state_proj = (d_state_proj * d_state[:, :, None]).reshape(flat_shape)

        d_emb = np.moveaxis(self.input_weights.mT @ d_input_proj, 2, 0).reshape(
            EMBEDDING_SIZE, -1
        )
        flat_tokens = _stack_bidirectional(tokens).ravel()
        return loss, ByteGru(
            np.stack(
                [np.bincount(flat_tokens, grad, PADDING + 1) for grad in d_emb], axis=1
            ),
            (d_input_proj @ cache.inputs.mT).sum(axis=0),
            (d_state_proj @ prev_state.mT).sum(axis=0),
            (d_logits @ cache.state.mT).sum(axis=0),
            d_logits[:, 0].sum(axis=(0, 2))[:, None],
        )

    def _run(self, tokens: np.ndarray) -> Iterator[_ForwardCache]:
        units = self.state_weights.shape[2]
        # An extra input feature, non-zero only for padding, saturates the update gate.
        embedding = np.zeros_like(
            self.embedding, shape=(PADDING + 1, EMBEDDING_SIZE + 1)
        )
        embedding[:, :-1], embedding[PADDING, -1] = self.embedding, _GATE_SATURATION
        weights = self._joined_weights()

        state = np.zeros((2, units, tokens.shape[1]), embedding.dtype)
        for step_tokens in _stack_bidirectional(tokens):
            inputs = embedding.take(step_tokens, axis=0).mT
            concat_buffer = np.empty_like(
                state, shape=(2, weights.shape[2], tokens.shape[1])
            )
            proj = weights @ np.concatenate([state, inputs], axis=1, out=concat_buffer)
            gates = np.tanh(proj[:, : 2 * units])
            state_proj = proj[:, 2 * units : 3 * units]
            gates += 1
            gates *= 0.5
            candidate = gates[:, units:] * state_proj
            candidate += proj[:, 3 * units :]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= gates[:, :units]
            state += candidate
            yield _ForwardCache(inputs[:, :-1], gates, state_proj, candidate, state)

    def _joined_weights(self) -> np.ndarray:
        """Fuse both gates and the candidate's state and input projections into one matrix."""
        units = self.state_weights.shape[2]
        weights = np.zeros_like(
            self.embedding, shape=(2, 4 * units, units + EMBEDDING_SIZE + 1)
        )
        weights[:, : 3 * units, :units] = self.state_weights
        weights[:, : 2 * units, units:-1] = self.input_weights[:, : 2 * units]
        weights[:, 3 * units :, units:-1] = self.input_weights[:, 2 * units :]
        weights[:, :units, -1] = 1
        # Gates compute sigmoid(x) as (1 + tanh(x / 2)) / 2, which is faster and cannot overflow.
        weights[:, : 2 * units] /= 2
        return weights

    def _softmax(self, logits: np.ndarray) -> np.ndarray:
        scores = logits[:, 0] + logits[::-1, 1] + self.output_bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        return scores / scores.sum(axis=1, keepdims=True)


def _stack_bidirectional(steps: np.ndarray) -> np.ndarray:
    return np.stack([steps, steps[::-1]], axis=1)


def train(
    tokens: np.ndarray,
    labels: np.ndarray,
    n_classes: int,
    *,
    units: int,
    steps: int,
    seed: int,
    batch_size: int = 48,
    learning_rate: float = 0.03,
) -> ByteGru:
    """Train on tokens of shape (step, sequence) using Adam with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    model = ByteGru.untrained(n_classes, units, rng)
    moments1, moments2 = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(labels), size=batch_size)
        _, grads = model.loss_and_gradient(tokens[:, batch_idx], labels[batch_idx])
        lr = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, moment1, moment2 in zip(
            model, grads, moments1, moments2, strict=True
        ):
            moment1 += 0.1 * (grad - moment1)
            moment2 += 0.01 * (grad**2 - moment2)
            weights -= lr * moment1 / (np.sqrt(moment2) + 1e-7)
    return model

"""A bidirectional GRU for per-byte classification (Cho et al., 2014).

The input is a matrix with one byte window per column. Both directions are computed in the same
array operations, stacked on a leading axis of length two. The gates have no bias beyond what the
embedding learns, and padding embeds to zero, so padding leaves the initial hidden state unchanged
and needs no mask.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256


class _StepState(NamedTuple):
    embedded: np.ndarray
    before: np.ndarray
    reset: np.ndarray
    keep: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    after: np.ndarray


class ByteGRU(NamedTuple):
    """The weights of the network, or the gradients of a loss with respect to them."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> ByteGRU:
        """Create a randomly initialised network with ``hidden_size`` units per direction."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.7 / hidden_size**0.5, shape).astype(np.float32)

        embedding = 3 * init_weights(PADDING + 1, hidden_size)
        embedding[PADDING] = 0
        gates = [
            init_weights(2, 3 * hidden_size, hidden_size),
            init_weights(2, 3 * hidden_size, hidden_size),
        ]
        return cls(
            embedding,
            *gates,
            init_weights(2, num_classes, hidden_size),
            0 * init_weights(num_classes, 1),
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by position, class and window, with zeros at padding."""
        states = np.stack([step.after for step in self._steps(windows)])
        return self._classify(states, windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteGRU:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        steps = list(self._steps(windows))
        states = np.stack([step.after for step in steps])
        valid_mask = windows != PADDING
        d_logits = self._classify(states, windows)
        d_logits[:, labels, np.arange(len(labels))] -= valid_mask
        d_logits /= valid_mask.sum()
        d_outputs = _stack_bidirectional(d_logits)
        d_states = self.to_class.mT @ d_outputs

        d_inputs = []
        d_from_state = np.zeros_like(self.from_state)
        d_carry = 0
        for step, d_state in zip(reversed(steps), d_states[::-1]):
            d_next_state = d_state + d_carry
            d_candidate = d_next_state * (1 - step.keep) * (1 - step.proposal**2)
            d_reset = d_candidate * step.recalled * _gate_derivative(step.reset)
            d_update = (
                d_next_state
                * (step.before - step.proposal)
                * _gate_derivative(step.keep)
            )
            d_state_proj = np.concatenate(
                [d_reset, d_update, d_candidate * step.reset], axis=1
            )
            d_inputs.append(np.concatenate([d_reset, d_update, d_candidate], axis=1))
            d_from_state += d_state_proj @ step.before.mT
            d_carry = d_next_state * step.keep + self.from_state.mT @ d_state_proj

        d_inputs = np.stack(d_inputs[::-1])
        byte_ids = _stack_bidirectional(windows).ravel()
        d_embedded = self.from_input.mT @ d_inputs
        unit_grads = np.moveaxis(d_embedded, 2, 0)
        d_embedding = np.stack(
            [np.bincount(byte_ids, grad.ravel(), PADDING + 1) for grad in unit_grads]
        )
        d_embedding[:, PADDING] = 0
        return ByteGRU(
            d_embedding.T,
            (d_inputs @ np.stack([step.embedded for step in steps])).sum(axis=0),
            d_from_state,
            (d_outputs @ states.mT).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def _steps(self, windows: np.ndarray) -> Iterator[_StepState]:
        hidden_size = self.from_state.shape[2]
        state = np.zeros((2, hidden_size, windows.shape[1]), self.embedding.dtype)
        for byte_ids in _stack_bidirectional(windows):
            embedded = self.embedding.take(byte_ids, axis=0)
            input_proj = self.from_input @ embedded.mT
            state_proj = self.from_state @ state
            gates = _gate_activation(
                input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            state_proj = state_proj[:, 2 * hidden_size :]
            candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * state_proj)
            next_state = candidate + update * (state - candidate)
            yield _StepState(
                embedded, state, reset, update, state_proj, candidate, next_state
            )
            state = next_state

    def _classify(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        outputs = self.to_class @ states
        logits = outputs[:, 0] + outputs[::-1, 1] + self.class_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * ((windows != PADDING) / exp_logits.sum(axis=1))[:, None]


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _gate_activation(values: np.ndarray) -> np.ndarray:
    """Compute ``sigmoid(2 * values)`` in place via tanh, the fastest option in NumPy."""
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * gate * (1 - gate)

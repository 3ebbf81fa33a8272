"""A gated recurrent (GRU) network for next-token prediction, implemented in NumPy.

The output is a class-factored softmax: it predicts an output unit's class, then the unit within
that class, so a prediction costs about ``2 * sqrt(n_units)``. A token id is
``unit + bucket * n_units``. The hash bucket is not predicted; it selects a second input embedding
that is added to the unit's. Arrays have one column per token, which keeps every reduction along a
short axis vectorized.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import prod
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np

from stillroom.llm.batches import lengths_to_offsets

# End-of-document token. As an input, it resets the hidden state to zero for the next document.
END = 0
SCORING_WINDOW_TOKENS = 4096


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions, which define the layout of the flat parameter vector.

    Each unit in the first ``n_classes`` classes represents one word. All other words share the
    units of the ``n_rare_classes``, and each also gets one of ``n_hashed`` hashed embeddings.
    """

    n_classes: int = 64
    class_size: int = 64
    n_hidden: int = 16
    n_rare_classes: int = 32
    n_hashed: int = 2048

    def __post_init__(self) -> None:
        if self.n_units * (1 + self.n_hashed) > 1 << 32:
            raise ValueError(
                "the network's tokens must fit into 32 bits; lower n_hashed"
            )

    @property
    def n_named(self) -> int:
        """The number of output units that represent a single word."""
        return self.n_classes * self.class_size

    @property
    def n_units(self) -> int:
        """The total number of output units."""
        return self.n_named + self.n_rare_classes * self.class_size

    @property
    def layout(self) -> dict[str, tuple[int, ...]]:
        """The shape of each parameter array. Gates are ordered update, reset, candidate."""
        n_hidden = self.n_hidden
        n_classes = self.n_classes + self.n_rare_classes
        return {
            "embedding": (self.n_units, n_hidden),
            "hashed": (1 + self.n_hashed, n_hidden),
            "from_input": (3 * n_hidden, n_hidden),
            "from_state": (3 * n_hidden, n_hidden),
            "gate_bias": (3 * n_hidden, 1),
            "to_class": (n_classes, n_hidden + 1),
            "to_token": (n_classes, self.class_size, n_hidden + 1),
        }

    @property
    def n_parameters(self) -> int:
        """The length of the parameter vector."""
        return sum(map(prod, self.layout.values()))

    def views(self, vector: np.ndarray) -> SimpleNamespace:
        """Return named zero-copy views into the vector. Output biases are in the last column."""
        parts = np.split(
            vector, np.cumsum([prod(shape) for shape in self.layout.values()])
        )
        named_parts = zip(self.layout.items(), parts)
        return SimpleNamespace(
            **{name: part.reshape(shape) for (name, shape), part in named_parts}
        )

    def initial(self, frequencies: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution regardless of context."""
        vector = np.zeros(self.n_parameters, np.float32)
        rng = np.random.default_rng(seed)
        p = self.views(vector)
        p.embedding[:] = rng.normal(0, 0.1, p.embedding.shape)
        for weights in (p.from_input, p.from_state):
            weights[:] = rng.normal(0, self.n_hidden**-0.5, weights.shape)
        # Floor the frequencies so unused units get finite logits but negligible probability.
        frequencies = np.maximum(frequencies, 1e-12)
        by_class = frequencies.reshape(-1, self.class_size)
        p.to_token[:, :, -1] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        p.to_class[:, -1] = np.log(by_class.sum(axis=1))
        return vector


class _ForwardCache(NamedTuple):
    """Per-step activations from a window's forward pass, saved for the backward pass."""

    embedded: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


def _log_softmax_with_grad(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return target log probabilities, overwriting ``logits`` with the cross-entropy gradient."""
    columns = np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[targets, columns]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / sum_exp
    logits[targets, columns] -= 1
    return target_logits - np.log(sum_exp)


class Network:
    """A GRU network backed by a flat parameter vector, which training updates in place."""

    def __init__(self, shape: NetworkShape, parameters: np.ndarray):
        self.shape = shape
        self.parameters = parameters
        self._p = shape.views(parameters)

    def blank_state(self, batch_size: int) -> np.ndarray:
        """Return the initial all-zero hidden state."""
        return np.zeros((self.shape.n_hidden, batch_size), self.parameters.dtype)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss, gradient and final hidden state for a window of shape (steps, batch).

        The incoming state is treated as a constant, which truncates backpropagation through time.
        """
        gradient = np.zeros_like(self.parameters)
        grads = self.shape.views(gradient)
        cache = self._forward(inputs, state)
        log_probs, d_states = self._predict(cache.after, targets, grads)
        self._backward(inputs, cache, d_states, grads)
        return -float(log_probs.sum()), gradient, cache.after[-1]

    def log_likelihoods(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        window_tokens: int = SCORING_WINDOW_TOKENS,
    ) -> np.ndarray:
        """Return the natural log probability of each document. Documents must end with ``END``.

        Documents are batched longest first, and each one's hidden state carries across windows.
        """
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        state = self.blank_state(len(order))
        totals = np.zeros(len(order))
        window_start = 0
        while batch_size := np.count_nonzero(lengths > window_start):
            n_steps = min(
                max(window_tokens // batch_size, 1), lengths[0] - window_start
            )
            steps = np.arange(window_start, window_start + n_steps)[:, None]
            positions = starts[:batch_size] + np.minimum(
                steps, lengths[:batch_size] - 1
            )
            states = self._forward(tokens[positions - 1], state[:, :batch_size]).after
            log_probs = self._predict(states, tokens[positions])[0] * (
                steps < lengths[:batch_size]
            )
            totals[order[:batch_size]] += log_probs.sum(axis=0, dtype=np.float64)
            state = states[-1]
            window_start = window_start + n_steps
        return totals

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        p, n_hidden = self._p, self.shape.n_hidden
        buckets, units = np.divmod(inputs, self.shape.n_units)
        embedded = p.embedding.take(units, axis=0) + p.hashed.take(buckets, axis=0)
        gates = p.from_input @ embedded.transpose(0, 2, 1)
        gates += p.gate_bias
        carry_mask = (inputs != END).astype(state.dtype)
        state_projections = np.empty_like(gates)
        prev_states, next_states = (
            np.empty((len(inputs), *state.shape), state.dtype) for _ in range(2)
        )
        for step, gate in enumerate(gates):
            prev_state = np.multiply(state, carry_mask[step], out=prev_states[step])
            projection = np.dot(p.from_state, prev_state, out=state_projections[step])
            sigmoid_gates = gate[: 2 * n_hidden]
            candidate = gate[2 * n_hidden :]
            # Compute the sigmoid in place via tanh to avoid temporary arrays.
            sigmoid_gates += projection[: 2 * n_hidden]
            sigmoid_gates *= 0.5
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += sigmoid_gates[n_hidden:] * projection[2 * n_hidden :]
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=next_states[step])
            state *= sigmoid_gates[:n_hidden]
            state += candidate
        return _ForwardCache(
            embedded,
            prev_states,
            gates,
            state_projections[:, 2 * n_hidden :],
            next_states,
        )

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        grads: SimpleNamespace | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities and hidden state gradients (``None`` without ``grads``).

        If ``grads`` is given, the output layer gradients are written to it.
        """
        p, shape = self._p, self.shape
        classes, unit_indices = np.divmod(
            targets.ravel() % shape.n_units, shape.class_size
        )
        order = np.argsort(
            classes.astype(np.min_scalar_type(len(p.to_class))), kind="stable"
        )
        classes = classes[order]
        unit_indices = unit_indices[order]
        offsets = lengths_to_offsets(np.bincount(classes)).tolist()
        groups = [
            (k, slice(*span))
            for k, span in enumerate(pairwise(offsets))
            if span[0] < span[1]
        ]
        features = np.ones((shape.n_hidden + 1, len(order)), states.dtype)
        features[:-1] = (
            states.transpose(1, 0, 2).reshape(shape.n_hidden, -1).take(order, axis=1)
        )

        class_logits = p.to_class @ features
        unit_logits = np.empty((shape.class_size, offsets[-1]), states.dtype)
        for k, members in groups:
            np.matmul(p.to_token[k], features[:, members], out=unit_logits[:, members])
        log_probs = _log_softmax_with_grad(
            class_logits, classes
        ) + _log_softmax_with_grad(unit_logits, unit_indices)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        if grads is None:
            return log_probs[inverse_order].reshape(targets.shape), None

        grads.to_class[:] = class_logits @ features.T
        d_features = p.to_class.T @ class_logits
        for k, members in groups:
            grads.to_token[k] = unit_logits[:, members] @ features[:, members].T
            d_features[:, members] += p.to_token[k].T @ unit_logits[:, members]
        d_states = (
            d_features[:-1].take(inverse_order, axis=1).reshape(-1, *targets.shape)
        )
        return log_probs[inverse_order].reshape(targets.shape), d_states.transpose(
            1, 0, 2
        )

    def _backward(
        self,
        inputs: np.ndarray,
        cache: _ForwardCache,
        d_states: np.ndarray,
        grads: SimpleNamespace,
    ) -> None:
        p, n_hidden = self._p, self.shape.n_hidden
        update, reset, candidate = np.split(cache.gates, 3, axis=1)
        # Derivatives of the new state with respect to each gate's projection of the previous state.
        d_candidate = (1 - update) * (1 - candidate * candidate)
        d_update = (cache.before - candidate) * update * (1 - update)
        d_reset = d_candidate * cache.recalled * reset * (1 - reset)
        d_gates = np.stack([d_update, d_reset, d_candidate * reset], axis=1)

        carry_mask = (inputs != END).astype(update.dtype)
        d_carry = 0
        for step in reversed(range(len(inputs))):
            d_state = d_states[step] + d_carry
            d_gates[step] *= d_state
            d_candidate[step] *= d_state
            d_carry = p.from_state.T @ d_gates[step].reshape(3 * n_hidden, -1)
            d_carry += d_state * update[step]
            d_carry *= carry_mask[step]

        d_gates = d_gates.reshape(cache.gates.shape)
        grads.from_state[:] = (d_gates @ cache.before.transpose(0, 2, 1)).sum(axis=0)
        # The input's contribution to the candidate bypasses the reset gate.
        d_gates[:, 2 * n_hidden :] = d_candidate
        grads.from_input[:] = (d_gates @ cache.embedded).sum(axis=0)
        grads.gate_bias[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        d_inputs = p.from_input.T @ d_gates
        embedding_indices = np.divmod(
            inputs.ravel().astype(np.intp), self.shape.n_units
        )
        for column in range(n_hidden):
            d_column = d_inputs[:, column].ravel().astype(float)
            for table, rows in zip((grads.hashed, grads.embedding), embedding_indices):
                table[:, column] = np.bincount(rows, d_column, len(table))

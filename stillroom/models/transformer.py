"""A transformer encoder with a binary classification head: weights, forward and backward passes.

This module implements the per-batch computation run inside a task. Hidden size, layer count and
maximum sequence length are inferred from the two weight tables, which are also the save format.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Cap the parameter count, since every task holds the weights, their gradient and two moments.
MAX_WEIGHTS = 30_000_000

_PIECE_EMBEDDINGS = "pieces"
_NORM_EPSILON = 1e-12
# Constants for the tanh approximation of GELU.
_GELU_SCALE = math.sqrt(2 / math.pi)
_GELU_CUBIC = 0.044715
# In float64, exp() neither overflows nor underflows for scores up to this magnitude.
_MAX_SAFE_ATTENTION_SCORE = 300

Tensors = dict[str, np.ndarray]
Positions = np.ndarray | slice
# An output and its backward function, which maps the output gradient to the input gradient.
OutputWithBackward = tuple[np.ndarray, Callable | None]


def tensor_shapes(
    n_pieces: int,
    n_positions: int,
    hidden_size: int,
    intermediate_size: int,
    n_layers: int,
) -> dict[str, tuple[int, int]]:
    """Return the shape of each model tensor, in the order used by the flat weight vector."""

    def dense_shapes(
        name: str, n_in: int = hidden_size, n_out: int = hidden_size
    ) -> dict:
        return {f"{name}.matrix": (n_in, n_out), f"{name}.bias": (1, n_out)}

    def norm_shapes(name: str) -> dict:
        return {f"{name}.gain": (1, hidden_size), f"{name}.bias": (1, hidden_size)}

    shapes = {
        _PIECE_EMBEDDINGS: (n_pieces, hidden_size),
        "position": (n_positions, hidden_size),
        **norm_shapes("input_norm"),
    }
    for layer in (f"layer{i}" for i in range(n_layers)):
        for projection in ("query", "key", "value", "output"):
            shapes |= dense_shapes(f"{layer}.{projection}")
        shapes |= norm_shapes(f"{layer}.attention_norm") | dense_shapes(
            f"{layer}.expand", n_out=intermediate_size
        )
        shapes |= dense_shapes(f"{layer}.reduce", n_in=intermediate_size) | norm_shapes(
            f"{layer}.output_norm"
        )
    return shapes | dense_shapes("pooler") | dense_shapes("classifier", n_out=2)


def _to_matrix(rows: pa.ChunkedArray) -> np.ndarray:
    return np.vstack(rows.to_numpy()).astype(np.float32)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.array(list(matrix), pa.list_(pa.float32()))


@dataclass(frozen=True, eq=False)
class Transformer:
    """A model with a flat weight vector. Calling it returns logits, so it is a batch teacher."""

    piece_ids: np.ndarray
    shapes: dict[str, tuple[int, int]]
    n_heads: int
    weights: np.ndarray

    @classmethod
    def from_tables(
        cls, piece_vectors: pa.Table, weights: pa.Table, n_heads: int
    ) -> Transformer:
        """Load and validate a model from ``piece_vectors`` and ``transformer_weights``."""
        pieces = piece_vectors.sort_by("piece_id")
        rows = weights.sort_by("row_no")
        tensors = (
            {_PIECE_EMBEDDINGS: _to_matrix(pieces["vector"])} if pieces.num_rows else {}
        )
        for name in rows["tensor_name"].unique().to_pylist():
            tensors[name] = _to_matrix(
                rows.filter(pc.field("tensor_name") == name)["row_values"]
            )
        actual_shapes = {name: tensor.shape for name, tensor in tensors.items()}
        n_positions, hidden_size = actual_shapes.get("position", (0, 0))
        intermediate_size = actual_shapes.get("layer0.expand.bias", (0, 0))[1]
        n_layers = len(
            {
                name.partition(".")[0]
                for name in actual_shapes
                if name.startswith("layer")
            }
        )
        shapes = tensor_shapes(
            pieces.num_rows, n_positions, hidden_size, intermediate_size, n_layers
        )
        if mismatched := sorted(
            {name for name, _ in shapes.items() ^ actual_shapes.items()}
        ):
            raise ValueError(
                f"missing, unknown or misshapen tensors: {', '.join(mismatched)}"
            )
        if hidden_size % n_heads:
            raise ValueError(f"{n_heads} heads cannot share a width of {hidden_size}")
        flat = np.concatenate([tensors[name].ravel() for name in shapes])
        if len(flat) > MAX_WEIGHTS:
            raise ValueError(
                f"more than {MAX_WEIGHTS:,} weights: too many to send to every task"
            )
        return cls(pieces["piece_id"].to_numpy(), shapes, n_heads, flat)

    def tables(self) -> dict[str, pa.Table]:
        """Serialize the model to the two tables that ``from_tables`` reads."""
        tensors = self.tensors(self.weights)
        piece_columns = {
            "piece_id": self.piece_ids,
            "vector": _to_list_array(tensors.pop(_PIECE_EMBEDDINGS)),
        }
        row_counts = [len(tensor) for tensor in tensors.values()]
        weight_columns = {
            "row_id": np.arange(sum(row_counts)),
            "tensor_name": np.repeat(list(tensors), row_counts),
            "row_no": np.concatenate(
                [np.arange(n_rows, dtype=np.int32) for n_rows in row_counts]
            ),
            "row_values": pa.concat_arrays(list(map(_to_list_array, tensors.values()))),
        }
        return {
            "piece_vectors": pa.table(piece_columns),
            "transformer_weights": pa.table(weight_columns),
        }

    def tensors(self, flat: np.ndarray) -> Tensors:
        """Split a vector with the same layout as the weights into named tensor views."""
        ends = np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        parts = zip(self.shapes.items(), np.split(flat, ends[:-1]))
        return {name: part.reshape(shape) for (name, shape), part in parts}

    @property
    def n_positions(self) -> int:
        """The maximum sequence length."""
        return self.shapes["position"][0]

    def decayed(self) -> np.ndarray:
        """Return the weight decay mask, which excludes biases and layer norm gains."""
        use_decay = [not name.endswith((".bias", ".gain")) for name in self.shapes]
        return np.repeat(
            use_decay, [math.prod(shape) for shape in self.shapes.values()]
        )

    def __call__(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return two float64 logits per sequence, independent of the rest of the batch."""
        tensors = self.tensors(self.weights)
        # Skip piece embeddings (most of the weights); adding position embeddings upcasts them.
        for name in tensors.keys() - {_PIECE_EMBEDDINGS}:
            tensors[name] = tensors[name].astype(np.float64)
        return _InferenceNetwork(tensors, {}, self.n_heads).logits(
            self._rows(ids), mask
        )[0]

    def gradient(
        self, ids: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight gradient of a batch's mean cross-entropy, and the batch's margins."""
        gradient = np.zeros_like(self.weights)
        network = _Network(
            self.tensors(self.weights), self.tensors(gradient), self.n_heads
        )
        logits, backward = network.logits(self._rows(ids), mask)
        error = _softmax(logits.copy())
        error[np.arange(len(labels)), labels] -= 1
        backward(error / len(labels))
        return gradient, logits[:, 1] - logits[:, 0]

    def _rows(self, ids: np.ndarray) -> np.ndarray:
        if ids.shape[1] > self.n_positions:
            raise ValueError(
                f"the model reads {self.n_positions} positions, not {ids.shape[1]}"
            )
        rows = np.searchsorted(self.piece_ids, ids).clip(max=len(self.piece_ids) - 1)
        if (is_unknown := self.piece_ids[rows] != ids).any():
            raise ValueError(f"piece {ids[is_unknown][0]} has no vector")
        return rows


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Apply softmax along the last axis, in place."""
    scores -= scores.max(axis=-1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=-1, keepdims=True)
    return scores


def _columnwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("...ip,...ip->...p", a, b)[..., None, :]


def _subtract_mean(x: np.ndarray) -> np.ndarray:
    return x - x.sum(axis=0) / len(x)


def _gelu(u: np.ndarray) -> OutputWithBackward:
    # (1 + tanh(z)) / 2 equals sigmoid(2z), which is cheaper to compute.
    gate = u * u
    gate *= -2 * _GELU_SCALE * _GELU_CUBIC
    gate -= 2 * _GELU_SCALE
    gate *= u
    with np.errstate(over="ignore"):
        np.exp(gate, out=gate)
    gate += 1
    output = u * np.reciprocal(gate, out=gate)

    def backward(grad: np.ndarray) -> np.ndarray:
        derivative = u * u
        derivative *= 6 * _GELU_SCALE * _GELU_CUBIC
        derivative += 2 * _GELU_SCALE
        derivative *= output
        derivative *= 1 - gate
        derivative += gate
        return np.multiply(derivative, grad, out=derivative)

    return output, backward


@dataclass(frozen=True)
class _Network:
    """The model's layers, operating on packed sequences of shape (hidden_size, total_tokens).

    Padding is skipped, and attention processes one sequence at a time so that it fits in the CPU
    cache. Each layer's backward function accumulates its parameter gradients into ``gradients``.
    """

    tensors: Tensors
    gradients: Tensors
    n_heads: int

    def dense(self, name: str, x: np.ndarray) -> OutputWithBackward:
        matrix = self.tensors[f"{name}.matrix"]
        output = matrix.T @ x
        output += self.tensors[f"{name}.bias"].T

        def backward(grad: np.ndarray) -> np.ndarray:
            self.gradients[f"{name}.matrix"] += x @ grad.T
            self.gradients[f"{name}.bias"] += np.einsum("ip->i", grad)
            return matrix @ grad

        return output, backward

    def norm(self, name: str, x: np.ndarray) -> OutputWithBackward:
        gain, hidden_size, normalized = (
            self.tensors[f"{name}.gain"].T,
            len(x),
            _subtract_mean(x),
        )
        std = np.sqrt(
            _columnwise_dot(normalized, normalized) / hidden_size + _NORM_EPSILON
        )
        normalized /= std
        output = normalized * gain
        output += self.tensors[f"{name}.bias"].T

        def backward(grad: np.ndarray) -> np.ndarray:
            self.gradients[f"{name}.gain"] += np.einsum("ip,ip->i", grad, normalized)
            self.gradients[f"{name}.bias"] += np.einsum("ip->i", grad)
            grad = _subtract_mean(grad * gain)
            grad -= normalized * (_columnwise_dot(grad, normalized) / hidden_size)
            return np.divide(grad, std, out=grad)

        return output, backward

    def attention(
        self, name: str, x: np.ndarray, query_idx: Positions, bounds: np.ndarray
    ) -> OutputWithBackward:
        """Compute self-attention at ``query_idx``, within the sequences delimited by ``bounds``."""
        hidden_size = len(x)
        scale = 1 / math.sqrt(len(x) // self.n_heads)
        query_bounds = np.searchsorted(np.arange(bounds[-1])[query_idx], bounds)
        seq_slices = [
            (np.s_[..., slice(*kv_span)], np.s_[..., slice(*query_span)])
            for kv_span, query_span in zip(
                pairwise(bounds.tolist()), pairwise(query_bounds.tolist())
            )
        ]

        def split_heads(merged: np.ndarray) -> np.ndarray:
            return merged.reshape(self.n_heads, -1, merged.shape[1])

        query, query_backward = self.dense(f"{name}.query", x[:, query_idx])
        key, key_backward = self.dense(f"{name}.key", x)
        value, value_backward = self.dense(f"{name}.value", x)
        # An offset shared by a sequence's keys or values cancels and would only add rounding error.
        first_value = value[:, bounds[:-1]]
        value -= first_value.repeat(np.diff(bounds), axis=1)
        key -= key[:, bounds[:-1]].repeat(np.diff(bounds), axis=1)
        query, key, value = (
            split_heads(query * scale),
            split_heads(key),
            split_heads(value),
        )
        context, exp_sums, exp_scores_by_seq = (
            np.empty_like(query),
            np.empty_like(query[:, :1]),
            [],
        )
        for kv_slice, query_slice in seq_slices:
            scores = key[kv_slice].mT @ query[query_slice]
            scores -= scores.max(axis=1, keepdims=True)
            exp_scores_by_seq.append(np.exp(scores, out=scores))
            exp_sums[query_slice] = scores.sum(axis=1, keepdims=True)
            np.matmul(value[kv_slice], scores, out=context[query_slice])
        context /= exp_sums
        merged = context.reshape(hidden_size, -1) + first_value.repeat(
            np.diff(query_bounds), axis=1
        )
        output, output_backward = self.dense(f"{name}.output", merged)

        def backward(grad: np.ndarray) -> np.ndarray:
            grad = split_heads(output_backward(grad)) / exp_sums
            grad_dot_context = _columnwise_dot(grad, context)
            grad_query, grad_key, grad_value = map(np.empty_like, (query, key, value))
            for (kv_slice, query_slice), exp_scores in zip(
                seq_slices, exp_scores_by_seq
            ):
                grad_scores = value[kv_slice].mT @ grad[query_slice]
                grad_scores -= grad_dot_context[query_slice]
                grad_scores *= exp_scores
                np.matmul(grad[query_slice], exp_scores.mT, out=grad_value[kv_slice])
                np.matmul(query[query_slice], grad_scores.mT, out=grad_key[kv_slice])
                np.matmul(key[kv_slice], grad_scores, out=grad_query[query_slice])
            grad_x = value_backward(grad_value.reshape(hidden_size, -1))
            grad_x += key_backward(grad_key.reshape(hidden_size, -1))
            grad_x[:, query_idx] += query_backward(
                grad_query.reshape(hidden_size, -1) * scale
            )
            return grad_x

        return output, backward

    def layer(
        self, name: str, x: np.ndarray, query_idx: Positions, bounds: np.ndarray
    ) -> OutputWithBackward:
        attention_output, attention_backward = self.attention(
            name, x, query_idx, bounds
        )
        attention_output += x[:, query_idx]
        normalized, norm_backward = self.norm(
            f"{name}.attention_norm", attention_output
        )
        expanded, expand_backward = self.dense(f"{name}.expand", normalized)
        activations, gelu_backward = _gelu(expanded)
        reduced, reduce_backward = self.dense(f"{name}.reduce", activations)
        reduced += normalized
        output, output_backward = self.norm(f"{name}.output_norm", reduced)

        def backward(grad: np.ndarray) -> np.ndarray:
            grad = output_backward(grad)
            grad += expand_backward(gelu_backward(reduce_backward(grad)))
            grad = norm_backward(grad)
            grad_x = attention_backward(grad)
            grad_x[:, query_idx] += grad
            return grad_x

        return output, backward

    def logits(self, rows: np.ndarray, mask: np.ndarray) -> OutputWithBackward:
        seq_idx, position = np.nonzero(mask)
        bounds = np.searchsorted(seq_idx, np.arange(len(mask) + 1))
        embedding_indices = {
            _PIECE_EMBEDDINGS: rows[seq_idx, position],
            "position": position,
        }
        embedded = np.add(
            *(
                self.tensors[name].take(idx, axis=0)
                for name, idx in embedding_indices.items()
            )
        )
        x, input_backward = self.norm("input_norm", np.ascontiguousarray(embedded.T))
        backward_fns = [input_backward]
        layers = [
            name.partition(".")[0]
            for name in self.tensors
            if name.endswith(".key.bias")
        ]
        for name in layers:
            # The pooler reads only each sequence's first token, so the last layer skips the rest.
            query_idx = bounds[:-1] if name == layers[-1] else slice(None)
            x, layer_backward = self.layer(name, x, query_idx, bounds)
            backward_fns.append(layer_backward)
        first_token_idx = slice(None) if layers else bounds[:-1]
        pooled, pooler_backward = self.dense("pooler", x[:, first_token_idx])
        pooled = np.tanh(pooled)
        logits, classifier_backward = self.dense("classifier", pooled)

        def backward(grad_logits: np.ndarray) -> None:
            grad = np.zeros_like(x)
            grad[:, first_token_idx] = pooler_backward(
                classifier_backward(grad_logits.T) * (1 - pooled * pooled)
            )
            for backward_fn in reversed(backward_fns):
                grad = backward_fn(grad)
            for name, idx in embedding_indices.items():
                flat_idx = idx * len(grad) + np.arange(len(grad))[:, None]
                np.add.at(
                    self.gradients[name].reshape(-1), flat_idx.ravel(), grad.ravel()
                )

        return logits.T, backward


def _attend_all_positions(
    query: np.ndarray,
    to_key: np.ndarray,
    to_value: np.ndarray,
    x: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Compute per-head self-attention for every position within its own sequence."""
    key, value = to_key @ x, to_value @ x
    # A sequence's scores are bounded by its largest query norm times its largest key norm.
    max_sq_norms = (
        np.maximum.reduceat(_columnwise_dot(a, a), bounds[:-1], axis=-1)
        for a in (query, key)
    )
    safe_mask = (
        np.multiply(*max_sq_norms).max(axis=(0, 1)) < _MAX_SAFE_ATTENTION_SCORE**2
    )
    context = np.empty_like(query)
    exp_sums = np.empty_like(query[:, :1])
    for (start, stop), is_safe in zip(pairwise(bounds.tolist()), safe_mask):
        seq_slice = np.s_[..., start:stop]
        scores = key[seq_slice].mT @ query[seq_slice]
        if not is_safe:
            scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        exp_sums[seq_slice] = scores.sum(axis=1, keepdims=True)
        np.matmul(value[seq_slice], scores, out=context[seq_slice])
    return np.divide(context, exp_sums, out=context)


def _attend_first_positions(
    query: np.ndarray,
    to_key: np.ndarray,
    to_value: np.ndarray,
    x: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Compute attention for one query per sequence, avoiding per-token key/value projections."""
    projected_queries = np.ascontiguousarray((to_key.mT @ query).transpose(2, 0, 1))
    sequences = (x[:, start:stop] for start, stop in pairwise(bounds.tolist()))
    weighted_means = [
        _softmax(q @ seq) @ seq.T for q, seq in zip(projected_queries, sequences)
    ]
    return to_value @ np.stack(weighted_means, axis=-1)


class _InferenceNetwork(_Network):
    """A float64 inference network whose attention saves no activations for a backward pass."""

    def attention(
        self, name: str, x: np.ndarray, query_idx: Positions, bounds: np.ndarray
    ) -> OutputWithBackward:
        hidden_size = len(x)
        head_size = len(x) // self.n_heads
        query = self.dense(f"{name}.query", x[:, query_idx])[0].reshape(
            self.n_heads, head_size, -1
        )
        query /= math.sqrt(head_size)
        to_key, to_value = (
            self.tensors[f"{name}.{projection}.matrix"].T.reshape(
                self.n_heads, head_size, hidden_size
            )
            for projection in ("key", "value")
        )
        attention_fn = (
            _attend_all_positions
            if isinstance(query_idx, slice)
            else _attend_first_positions
        )
        merged = attention_fn(query, to_key, to_value, x, bounds).reshape(
            hidden_size, -1
        )
        # The key bias cancels in the softmax, and the value bias passes through the weighted mean.
        merged += self.tensors[f"{name}.value.bias"].T
        return self.dense(f"{name}.output", merged)[0], None

"""Data-parallel training of the GRU network on the full training set.

Each document is assigned by a hash of its tokens to one phase, and within it to one shard of
bounded size. In each phase, every shard trains a replica of the current network with truncated
backpropagation, and the replicas are averaged by tree aggregation. More data means more shards,
never larger tasks. A shard's result depends only on its documents, so training is deterministic
across task retries, input partitioning and Arrow batch sizes. The only exception is rows duplicated
often enough to fill a shard, which are salted by row position.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillroom.llm.batches import byte_view
from stillroom.llm.gru import Network, NetworkShape
from stillroom.sources.files import stage_as_parquet

TOKEN_DTYPE = np.dtype("<u4")

_REPLICA_SCHEMA = "shard bigint, n_tokens bigint, parameters binary"
_FAN_IN = 32
_MOMENTUM, _SMOOTHING = 0.9, 0.99


@dataclass(frozen=True)
class Schedule:
    """Training schedule. A larger shard increases the batch size, not the number of steps."""

    n_phases: int = 4
    shard_tokens: int = 1_000_000
    steps_per_shard: int = 200
    window: int = 16
    learning_rate: float = 0.02


def train_shard(
    network: Network, tokens: np.ndarray, schedule: Schedule, lr: float
) -> None:
    """Run one epoch of Adam over concatenated documents, decaying the learning rate to zero.

    The token stream is split into a batch of equal-length sequences, padded by wrapping around to
    the start. Each sequence's hidden state carries across windows.
    """
    batch_size = ceil(len(tokens) / (schedule.window * schedule.steps_per_shard))
    n_steps = ceil(len(tokens) / (schedule.window * batch_size))
    inputs, targets = (
        np.resize(stream, (batch_size, n_steps, schedule.window))
        .transpose(1, 2, 0)
        .copy()
        for stream in (np.roll(tokens, 1), tokens)
    )
    state = network.blank_state(batch_size)
    exp_avg, exp_avg_sq = np.zeros(
        (2, len(network.parameters)), network.parameters.dtype
    )
    for step in range(n_steps):
        _, gradient, state = network.gradient(inputs[step], targets[step], state)
        # Average the gradient over the window's tokens and clip its L2 norm to 1.
        gradient *= 1 / max(inputs[step].size, float(np.linalg.norm(gradient)))
        exp_avg += (1 - _MOMENTUM) * (gradient - exp_avg)
        exp_avg_sq += (1 - _SMOOTHING) * (gradient * gradient - exp_avg_sq)
        bias_correction = (1 - _SMOOTHING ** (step + 1)) ** 0.5 / (
            1 - _MOMENTUM ** (step + 1)
        )
        network.parameters -= (
            lr
            * (1 - step / n_steps)
            * bias_correction
            * exp_avg
            / (exp_avg_sq**0.5 + 1e-6)
        )


def _replica_table(shard: int, n_tokens: int, parameters: np.ndarray) -> pa.Table:
    serialized = parameters.astype(np.float32).tobytes()
    return pa.table(
        {"shard": [shard], "n_tokens": [n_tokens], "parameters": [serialized]}
    )


def _average_replicas(copies: pa.Table) -> pa.Table:
    copies = copies.sort_by("shard")
    weights = copies["n_tokens"].to_numpy()
    vectors = byte_view(copies["parameters"].combine_chunks())[0].view(np.float32)
    mean = np.average(vectors.reshape(len(weights), -1), axis=0, weights=weights)
    return _replica_table(copies["parent"][0].as_py(), int(weights.sum()), mean)


def _train_phase(
    docs: DataFrame,
    n_shards: int,
    shape: NetworkShape,
    start: np.ndarray,
    schedule: Schedule,
    lr: float,
) -> np.ndarray:
    def train_replica(shard: pa.Table) -> pa.Table:
        stream = shard.sort_by("draw")["tokens"].combine_chunks()
        tokens = byte_view(stream)[0].view(TOKEN_DTYPE)
        network = Network(shape, start.copy())
        train_shard(network, tokens, schedule, lr)
        return _replica_table(
            shard["shard"][0].as_py(), len(tokens), network.parameters
        )

    sharded = docs.selectExpr(
        "tokens", "draw", f"int(pmod(xxhash64(draw), {n_shards})) AS shard"
    )
    partitioned = sharded.repartitionById(n_shards, "shard")
    replicas = partitioned.groupBy("shard").applyInArrow(train_replica, _REPLICA_SCHEMA)
    while n_shards > 1:
        by_parent = replicas.selectExpr("*", f"shard DIV {_FAN_IN} AS parent").groupBy(
            "parent"
        )
        replicas = by_parent.applyInArrow(_average_replicas, _REPLICA_SCHEMA)
        n_shards = ceil(n_shards / _FAN_IN)
    return np.frombuffer(replicas.collect()[0].parameters, np.float32)


def train(
    docs: DataFrame, shape: NetworkShape, parameters: np.ndarray, schedule: Schedule
) -> np.ndarray:
    """Train for one epoch and return the updated parameters.

    ``docs`` must be materialized, with columns ``doc_id``, ``row_no`` and ``tokens``. The id is
    included in the hash so that large groups of duplicate documents are spread across shards.
    """
    hashed = docs.selectExpr("tokens", "row_no", "xxhash64(doc_id, tokens) AS draw")
    hashed = hashed.selectExpr("*", f"pmod(draw, {schedule.n_phases}) AS phase")
    size_aggs = F.count("*").alias("copies"), F.sum(F.length("tokens")).alias("n_bytes")
    sizes = stage_as_parquet(hashed.groupBy("phase", "draw").agg(*size_aggs))
    hot_keys = sizes.filter(
        f"copies > 1 AND n_bytes > {schedule.shard_tokens * TOKEN_DTYPE.itemsize}"
    )
    if not hot_keys.isEmpty():
        salted_hash = F.expr("if(copies IS NULL, draw, xxhash64(draw, row_no))")
        hashed = hashed.join(hot_keys, ["phase", "draw"], "left").withColumn(
            "draw", salted_hash
        )
    for phase, n_bytes in sorted(sizes.groupBy("phase").sum("n_bytes").collect()):
        n_shards = ceil(n_bytes / TOKEN_DTYPE.itemsize / schedule.shard_tokens)
        lr = schedule.learning_rate * (1 - phase / schedule.n_phases)
        phase_docs = hashed.filter(f"phase = {phase}")
        parameters = _train_phase(phase_docs, n_shards, shape, parameters, schedule, lr)
    return parameters

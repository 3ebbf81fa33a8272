"""A teacher model trained on Spark in epochs, with early stopping and resumable checkpoints.

The model is a wide linear classifier over hashed words or subword pieces. Reviews are encoded once
and bucketed by a hash of their ID. Each epoch randomly reassigns the buckets to its steps, and each
step reads only its own buckets. Spark sums the gradient over the whole mini-batch and AdamW applies
a single update, so the result is independent of partitioning and Arrow batch size.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillroom.functions.murmur import murmur3
from stillroom.functions.sql import literal
from stillroom.models.sparse import (
    SparseRows,
    map_features,
    packed,
    sigmoid,
    sum_by_group,
    build_unit_vectors,
)
from stillroom.operators.subwords import WordPieces, encode
from stillroom.operators.teacher_outputs import loss_and_accuracy
from stillroom.operators.vectorizer import count_terms, with_terms
from stillroom.options import (
    EncodingOptions,
    FinetuneOptions,
    TeacherOptions,
    VectorizerOptions,
)
from stillroom.sources import files
from stillroom.sources.stored import current_version, new_version
from stillroom.sources.tables import collect_bounded, read_table, table_path

log = logging.getLogger(__name__)

_SPREAD_FLOOR = 3e-4
_BUCKETS_PER_STEP = 2
# Split each bucket across several files so that multiple tasks can process a step in parallel.
_ROWS_PER_FILE, _MAX_FILES_PER_BUCKET = 4500, 16


@dataclass(frozen=True)
class HashedWords:
    """Encodes a whole text as an L2-normalized binary vector of hashed words."""

    size: int

    def transform(self, documents_df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``features``, matching a binary ``HashingTF`` plus ``Normalizer``.

        Each distinct word is hashed only once per batch.
        """
        size = self.size

        def vectorize(terms: pa.Array) -> pa.Array:
            words = terms.flatten().dictionary_encode()
            feature_idx = (murmur3(words.dictionary) % size)[words.indices.to_numpy()]
            row_idx = np.repeat(np.arange(len(terms)), np.diff(terms.offsets))
            flat_idx = np.sort(row_idx * size + feature_idx)
            row_idx, feature_idx = np.divmod(
                flat_idx[np.diff(flat_idx, prepend=-1) > 0], size
            )
            return build_unit_vectors(
                row_idx, feature_idx, np.ones(len(row_idx)), len(terms), size
            )

        terms_df = with_terms(documents_df, VectorizerOptions(max_words=1))
        features = F.arrow_udf(vectorize, VectorUDT())("terms")
        return terms_df.withColumn("features", features).drop("terms")


@dataclass(frozen=True)
class PieceCounts:
    """Encodes a whole text as the counts of its subword pieces."""

    piece_ids: dict[str, int]

    @property
    def size(self) -> int:
        """The number of features."""
        return len(self.piece_ids)

    def transform(self, documents_df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``features``."""
        options = EncodingOptions(truncation=False, padding="none")
        passthrough_cols = documents_df.drop("text").columns
        encoded_df = encode(documents_df, WordPieces(self.piece_ids), options)
        terms_df = encoded_df.selectExpr(
            *passthrough_cols, "cast(input_ids AS array<string>) AS terms"
        )
        counts_df = count_terms(
            terms_df, [str(piece_id) for piece_id in self.piece_ids.values()]
        )
        return counts_df.withColumnRenamed("term_counts", "features")


_ENCODERS = {encoder.__name__: encoder for encoder in (HashedWords, PieceCounts)}


@dataclass(frozen=True, eq=False)
class Teacher:
    """An encoder and the weights of a linear binary classifier; the last weight is the bias."""

    encoder: HashedWords | PieceCounts
    weights: np.ndarray

    @classmethod
    def untrained(cls, options: TeacherOptions) -> Teacher:
        """Create a zero-initialized teacher over hashed words."""
        return cls(
            HashedWords(2**options.hash_bits), np.zeros(2**options.hash_bits + 1)
        )

    @classmethod
    def pretrained(cls, word_pieces: pa.Table) -> Teacher:
        """Create a teacher from the pretrained weights stored with the subword vocabulary."""
        pieces = word_pieces.sort_by("piece_id")
        ids = WordPieces.from_table(pieces).ids
        margins = pieces["weight_1"].to_numpy() - pieces["weight_0"].to_numpy()
        return cls(PieceCounts(ids), np.append(margins, 0))

    @property
    def name(self) -> str:
        """A unique checkpoint name derived from a hash of the weights."""
        return f"teacher-{weights_digest(self.weights)[:16]}"

    def margins(self, encoded_df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``margin``, the second logit minus the first."""
        weights = self.weights
        return map_features(
            encoded_df,
            lambda rows: [{"margin": rows.dot(weights) + weights[-1]}],
            "margin double",
        )

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``logit_0`` and ``logit_1``, in single precision."""
        logit_exprs = (
            "float(0D - margin / 2) AS logit_0",
            "float(margin / 2) AS logit_1",
        )
        margins_df = self.margins(self.encoder.transform(documents_df))
        return margins_df.selectExpr("* EXCEPT (margin)", *logit_exprs)


@dataclass(frozen=True)
class Progress:
    """The metrics and checkpoint location of each completed epoch in a run."""

    epochs: tuple[dict[str, Any], ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Progress:
        """Load the progress recorded by the latest checkpoint in ``folder``, if any."""
        latest_path = current_version(spark, f"{folder}/checkpoints")
        return cls(
            tuple(files.read_json(spark, f"{latest_path}/epochs.json"))
            if latest_path
            else ()
        )

    @property
    def best_epoch(self) -> int:
        """The first epoch with the lowest validation loss, or the last if no validation was run."""
        losses = [epoch["figures"].get("val/loss") for epoch in self.epochs]
        return len(losses) - 1 if None in losses else losses.index(min(losses))

    def checkpoint(self, folder: str, epoch: int | None = None) -> tuple[str, str]:
        """Return the checkpoint path and weights digest for an epoch (default: the best)."""
        if not self.epochs:
            raise FileNotFoundError(f"no teacher checkpoint in {folder}")
        record = self.epochs[self.best_epoch if epoch is None else epoch]
        return f"{folder}/checkpoints/{record['checkpoint']}", record["sha256"]

    def is_finished(self, options: TeacherOptions | FinetuneOptions) -> bool:
        """Return whether training has reached ``max_epochs`` or should stop early."""
        if not self.epochs:
            return False
        return len(self.epochs) >= min(
            options.max_epochs, self.best_epoch + 1 + options.patience
        )

    def scalar_log(self, run_id: int) -> pa.Table:
        """Return the metrics as a table with the ``scalar_logs`` schema."""
        records = [
            {
                "run_id": run_id,
                "tag": tag,
                "epoch_no": np.int32(epoch_idx),
                "step_no": epoch_idx,
                "scalar_value": value,
                "logged_at": datetime.fromisoformat(epoch["finished_at"]),
            }
            for epoch_idx, epoch in enumerate(self.epochs)
            for tag, value in epoch["figures"].items()
        ]
        return pa.Table.from_pylist(records)


def weights_digest(weights: np.ndarray) -> str:
    """Return the SHA-256 digest of the weights, normalizing -0.0 to 0.0."""
    return hashlib.sha256((weights + 0.0).tobytes()).hexdigest()


def load_teacher(spark: SparkSession, folder: str, epoch: int | None = None) -> Teacher:
    """Load an epoch's checkpoint (default: the best), raising if it is missing or corrupt."""
    checkpoint, digest = Progress.load(spark, folder).checkpoint(folder, epoch)
    encoder_config = files.read_json(spark, f"{folder}/encoder.json")
    encoder = _ENCODERS[encoder_config.pop("kind")](**encoder_config)
    table = collect_bounded(read_table(spark, checkpoint, "weights"), "teacher weights")
    weights = sum_by_group(
        table["position"].to_numpy(), table["weight"].to_numpy(), encoder.size + 1
    )
    if weights_digest(weights) != digest:
        raise ValueError(f"the teacher checkpoint {checkpoint} is damaged")
    return Teacher(encoder, weights)


def record_epoch(
    spark: SparkSession,
    folder: str,
    prev_progress: Progress,
    metrics: dict,
    weights: np.ndarray,
    tables: Mapping[str, pa.Table],
) -> Progress:
    """Write an epoch's weight tables to a new checkpoint, committed only once fully written."""
    with new_version(spark, f"{folder}/checkpoints") as checkpoint:
        record = {
            "figures": metrics,
            "checkpoint": checkpoint.rpartition("/")[2],
            "sha256": weights_digest(weights),
            "finished_at": datetime.now(UTC).isoformat(),
        }
        progress = Progress((*prev_progress.epochs, record))
        for name, table in tables.items():
            files.write_small_table(spark, table_path(checkpoint, name), table)
        files.write_json(spark, f"{checkpoint}/epochs.json", progress.epochs)
    return progress


def _save_epoch(
    spark: SparkSession,
    folder: str,
    teacher: Teacher,
    prev_progress: Progress,
    metrics: dict,
) -> Progress:
    nonzero_idx = np.flatnonzero(teacher.weights).astype(np.int32)
    table = pa.table(
        {
            "position": nonzero_idx,
            "weight": teacher.weights[nonzero_idx].astype(np.float32),
        }
    )
    return record_epoch(
        spark, folder, prev_progress, metrics, teacher.weights, {"weights": table}
    )


def learning_rate(epochs_done: float, options: TeacherOptions) -> float:
    """Return the learning rate: linear warmup, then linear decay to zero at ``max_epochs``."""
    if epochs_done < options.warmup_epochs:
        return options.learning_rate * epochs_done / options.warmup_epochs
    remaining = (options.max_epochs - epochs_done) / (
        options.max_epochs - options.warmup_epochs
    )
    return options.learning_rate * max(remaining, 0.0)


@dataclass(frozen=True)
class MiniBatches:
    """Encoded reviews in shared storage, partitioned by fold and bucket."""

    table: DataFrame
    n_steps: int
    seed: int

    @classmethod
    def of(
        cls, reviews_df: DataFrame, teacher: Teacher, options: TeacherOptions
    ) -> MiniBatches:
        """Encode and stage distinct reviews, adding steps as needed to limit the batch size."""
        if not (n_train := reviews_df.filter("fold = 'fit'").count()):
            raise ValueError("there are no labelled reviews to train the teacher on")
        n_steps = max(
            options.steps_per_epoch, math.ceil(n_train / options.max_step_rows)
        )
        n_buckets = n_steps * _BUCKETS_PER_STEP
        n_files = min(
            math.ceil(n_train / n_buckets / _ROWS_PER_FILE), _MAX_FILES_PER_BUCKET
        )
        hash_expr = f"xxhash64(review_id, {literal(options.seed)})"
        partition_expr = f"int(pmod({hash_expr}, {n_buckets * n_files})) AS part"
        encoded_df = teacher.encoder.transform(reviews_df).selectExpr(
            "label", "features", "fold", partition_expr
        )
        partitioned_df = packed(encoded_df).repartitionById(n_buckets * n_files, "part")
        bucketed_df = partitioned_df.selectExpr(
            "* EXCEPT (part)", f"part % {n_buckets} AS bucket"
        )
        staged_df = files.stage_as_parquet(bucketed_df, ["fold", "bucket"])
        return cls(staged_df, n_steps, options.seed)

    def steps(self, epoch: int) -> Iterator[DataFrame]:
        """Yield one mini-batch per step, reading each training row once per epoch."""
        rng = np.random.default_rng([self.seed, epoch])
        for buckets in rng.permutation(self.n_steps * _BUCKETS_PER_STEP).reshape(
            self.n_steps, -1
        ):
            yield self.table.filter(
                f"fold = 'fit' AND bucket IN ({', '.join(map(str, buckets))})"
            )


def _mean_gradient(batch_df: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Return the gradient of a mini-batch's mean log loss, or zeros if the batch is empty.

    Each step runs a bounded number of tasks, and each task returns one row of partial sums.
    """
    size = len(weights)

    def sum_partition_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Layout: weight gradient sums, bias gradient sum, row count.
        sums = np.zeros(size + 1)
        for batch in batches:
            rows = SparseRows.of(batch["features"])
            error = sigmoid(rows.dot(weights) + weights[-1]) - batch["label"].to_numpy()
            sums += sum_by_group(rows.feature, rows.value * error[rows.row], size + 1)
            sums[-2:] += error.sum(), rows.n_rows
        nonzero_idx = np.flatnonzero(sums).astype(np.int32)
        yield pa.record_batch(
            {
                "positions": [nonzero_idx.tobytes()],
                "totals": [sums[nonzero_idx].tobytes()],
            }
        )

    partial_sums_df = batch_df.select("label", "features").mapInArrow(
        sum_partition_gradients, "positions binary, totals binary"
    )
    sums = np.zeros(size + 1)
    for record in partial_sums_df.toArrow().to_pylist():
        sums[np.frombuffer(record["positions"], np.int32)] += np.frombuffer(
            record["totals"]
        )
    return sums[:-1] / max(sums[-1], 1)


def _train_epoch(
    dataset: MiniBatches, weights: np.ndarray, epoch: int, options: TeacherOptions
) -> np.ndarray:
    """Run one epoch of AdamW. Moments reset each epoch, so checkpoints need only the weights."""
    n_steps = dataset.n_steps
    exp_avg = exp_avg_sq = np.zeros_like(weights)
    for step, batch_df in enumerate(dataset.steps(epoch)):
        gradient = _mean_gradient(batch_df, weights)
        gradient /= max(1.0, np.linalg.norm(gradient) / options.max_grad_norm)
        exp_avg = 0.9 * exp_avg + 0.1 * gradient
        exp_avg_sq = 0.999 * exp_avg_sq + 0.001 * gradient**2
        # The large epsilon keeps rare words from getting updates as large as those of common words.
        denom = np.sqrt(exp_avg_sq / (1 - 0.999 ** (step + 1))) + _SPREAD_FLOOR
        direction = exp_avg / (1 - 0.9 ** (step + 1)) / denom
        direction[:-1] += options.weight_decay * weights[:-1]
        # The bias is added unscaled to every review's margin, so it takes smaller steps.
        direction[-1] *= 0.1
        weights = (
            weights - learning_rate(epoch + (step + 0.5) / n_steps, options) * direction
        )
    # Round to the checkpoint's float32 precision so resumed and uninterrupted runs match exactly.
    return weights.astype(np.float32).astype(np.float64)


def train_teacher(
    initial_teacher: Teacher,
    reviews_df: DataFrame,
    folder: str,
    options: TeacherOptions,
    run_id: int,
) -> Progress:
    """Train on the distinct reviews in fold 'fit', with early stopping on fold 'val'.

    Each epoch writes a checkpoint to ``folder``, and later calls resume from the latest one.
    """
    spark = reviews_df.sparkSession
    progress = Progress.load(spark, folder)
    if progress.is_finished(options):
        return progress
    if progress.epochs:
        teacher = load_teacher(spark, folder, len(progress.epochs) - 1)
    else:
        teacher = initial_teacher
        encoder_config = {
            "kind": type(initial_teacher.encoder).__name__,
            **vars(initial_teacher.encoder),
        }
        files.write_json(spark, f"{folder}/encoder.json", encoder_config)
    dataset = MiniBatches.of(reviews_df, teacher, options)

    while not progress.is_finished(options):
        epoch = len(progress.epochs)
        weights = _train_epoch(dataset, teacher.weights, epoch, options)
        teacher = replace(teacher, weights=weights)
        metrics = {}
        for row in loss_and_accuracy(
            teacher.margins(dataset.table), ["fold"]
        ).collect():
            split_name = "train" if row.fold == "fit" else row.fold
            metrics |= {
                f"{split_name}/loss": row.log_loss,
                f"{split_name}/acc": row.accuracy,
            }
        log.info("epoch %d: %s", epoch, metrics)
        progress = _save_epoch(spark, folder, teacher, progress, metrics)
        scalars = progress.scalar_log(run_id)
        files.write_small_table(spark, table_path(folder, "scalar_logs"), scalars)
    return progress

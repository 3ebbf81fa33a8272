"""Fine-tune a transformer on Spark using local AdamW steps and periodic model averaging.

Running a Spark job per mini-batch of 16 reviews would be dominated by task startup overhead, so
each epoch is split into rounds. In a round, every replica starts from the same weights and
optimizer moments and runs mini-batch steps on its own shard of the reviews. Executors then average
the replicas slice by slice, so the driver collects one model regardless of the replica count.

Reviews are encoded once and stored in buckets. Each epoch reassigns buckets to rounds and rows to
replicas; a round reads only its own buckets. Shard assignment and row order are derived from the
review ids, so neither input partitioning nor task retries affect the model.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stillroom.functions.sql import literal
from stillroom.models.teacher import Progress, record_epoch, weights_digest
from stillroom.models.transformer import Transformer
from stillroom.operators.subwords import WordPieces, encode, score_batches
from stillroom.operators.teacher_outputs import loss_and_accuracy
from stillroom.options import EncodingOptions, FinetuneOptions
from stillroom.sources import files
from stillroom.sources.tables import collect_bounded, read_table, table_path

log = logging.getLogger(__name__)

_MODEL_KIND = "Transformer"
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-8
_BUCKETS_PER_ROUND = 4
_SLICE_SIZE, _MIN_SLICE_SIZE = 2**18, 2**12
# Approximate number of values averaged per task; more replicas mean smaller slices and more tasks.
_AVERAGED_AT_ONCE = 2**22
_SLICE_SCHEMA = "slice_no int, entries binary, n_rows bigint"
# Scoring batches (texts) and update chunks (weights) are sized to fit in the CPU cache.
_SCORING_BATCH_SIZE = 16
_UPDATE_CHUNK_SIZE = 2**15


@dataclass(frozen=True)
class TransformerTeacher:
    """A transformer teacher model with its vocabulary and text encoding options."""

    vocabulary: WordPieces
    encoding: EncodingOptions
    network: Transformer

    def __post_init__(self) -> None:
        if (
            not self.encoding.truncation
            or self.encoding.max_length > self.network.n_positions
        ):
            raise ValueError(
                f"texts must be truncated to {self.network.n_positions} positions"
            )

    @classmethod
    def pretrained(
        cls, spark: SparkSession, folder: str, encoding: EncodingOptions, n_heads: int
    ) -> TransformerTeacher:
        """Read ``word_pieces``, ``piece_vectors`` and ``transformer_weights`` from a folder."""
        word_pieces, embeddings, weights = (
            collect_bounded(read_table(spark, folder, name), name)
            for name in ("word_pieces", "piece_vectors", "transformer_weights")
        )
        network = Transformer.from_tables(embeddings, weights, n_heads)
        return cls(WordPieces.from_table(word_pieces), encoding, network)

    @staticmethod
    def is_saved_in(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a fine-tuning run."""
        path = f"{folder}/encoder.json"
        return (
            files.exists(spark, path)
            and files.read_json(spark, path)["kind"] == _MODEL_KIND
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, epoch: int | None = None
    ) -> TransformerTeacher:
        """Load an epoch's checkpoint (the best by default). Raise if it is missing or corrupt."""
        checkpoint, digest = Progress.load(spark, folder).checkpoint(folder, epoch)
        settings = files.read_json(spark, f"{folder}/encoder.json")
        encoding = EncodingOptions(**settings["encoding"])
        teacher = cls.pretrained(spark, checkpoint, encoding, settings["n_heads"])
        if weights_digest(teacher.network.weights) != digest:
            raise ValueError(f"the teacher checkpoint {checkpoint} is damaged")
        return teacher

    @property
    def name(self) -> str:
        """A unique checkpoint name derived from the weights digest."""
        return f"transformer-{weights_digest(self.network.weights)[:16]}"

    def with_weights(self, weights: np.ndarray) -> TransformerTeacher:
        """Return a copy of this teacher with the given weights."""
        return replace(self, network=replace(self.network, weights=weights))

    def logits(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with ``logit_0`` and ``logit_1``. Null text is treated as empty."""
        vocabulary = self.vocabulary
        network = self.network
        return score_batches(
            documents, vocabulary, network, self.encoding, _SCORING_BATCH_SIZE
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Compute ``logits`` and cast them to float, the storage type of teacher outputs."""
        cast_exprs = (f"float({name}) AS {name}" for name in ("logit_0", "logit_1"))
        return self.logits(documents).selectExpr(
            "* EXCEPT (logit_0, logit_1)", *cast_exprs
        )


@dataclass(frozen=True)
class TrainingSchedule:
    """The replica count, round count and learning rate schedule for ``n_fit`` training reviews."""

    n_fit: int
    options: FinetuneOptions

    @property
    def n_replicas(self) -> int:
        """The replica count. Scales with sqrt(n_fit) so steps per replica grow at the same rate."""
        n_batches = self.n_fit / self.options.batch_size
        return min(self.options.max_replicas, math.ceil(math.sqrt(n_batches) / 4))

    @property
    def steps_per_epoch(self) -> float:
        """The average number of steps per replica in one epoch."""
        return self.n_fit / (self.options.batch_size * self.n_replicas)

    @property
    def n_rounds(self) -> int:
        """The number of averaging rounds per epoch."""
        return math.ceil(self.steps_per_epoch / self.options.steps_per_round)

    @property
    def slice_size(self) -> int:
        """The number of values per replica that one task averages."""
        return max(
            _MIN_SLICE_SIZE, min(_SLICE_SIZE, _AVERAGED_AT_ONCE // self.n_replicas)
        )

    def steps_before(self, epoch: int, round_no: int) -> float:
        """Return the cumulative number of steps per replica at the start of a round."""
        return (epoch + round_no / self.n_rounds) * self.steps_per_epoch

    def rate(self, step: float) -> float:
        """Return the learning rate: linear warmup, then linear decay to zero at ``max_epochs``."""
        total_steps = self.options.max_epochs * self.steps_per_epoch
        warmup = self.options.warmup_steps / self.n_replicas
        if step >= total_steps:
            return 0.0
        factor = (
            step / warmup
            if step < warmup
            else (total_steps - step) / (total_steps - warmup)
        )
        scale = min(self.n_replicas, self.options.max_rate_scale)
        return self.options.learning_rate * scale * factor


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``size``; only the last batch may be smaller."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        n_batched_rows = rows.num_rows - rows.num_rows % size
        yield from (rows.slice(start, size) for start in range(0, n_batched_rows, size))
        remainder = (
            [rows.slice(n_batched_rows)] if n_batched_rows < rows.num_rows else []
        )
    yield from remainder


def _adamw_step(
    state: np.ndarray, gradient: np.ndarray, decay: np.ndarray, timestep: int, lr: float
) -> None:
    """Apply one AdamW update in place, overwriting ``gradient`` as a scratch buffer."""
    weights, exp_avg, exp_avg_sq = state
    exp_avg += (1 - _BETA_1) * (gradient - exp_avg)
    update = np.square(gradient, out=gradient)
    update -= exp_avg_sq
    update *= 1 - _BETA_2
    exp_avg_sq += update
    bias_correction = math.sqrt(1 - _BETA_2**timestep)
    np.sqrt(exp_avg_sq, out=update)
    update += _EPSILON * bias_correction
    np.divide(exp_avg, update, out=update)
    update *= bias_correction / (1 - _BETA_1**timestep)
    update += decay * weights
    update *= lr
    weights -= update


def run_local_steps(
    teacher: TransformerTeacher,
    state: np.ndarray,
    batches: Iterable[pa.RecordBatch],
    schedule: TrainingSchedule,
    step: float,
) -> tuple[int, np.ndarray]:
    """Run one AdamW step per batch, updating ``state`` (weights and both moments) in place.

    Returns the review count and the sums of losses and correct predictions, each measured before
    the batch's update.
    """
    options = schedule.options
    network = replace(teacher.network, weights=state[0])
    decay = np.float32(options.weight_decay) * network.decayed()
    n_rows, metric_sums = 0, np.zeros(2)
    for timestep, batch in enumerate(
        _rebatch(batches, options.batch_size), math.ceil(step) + 1
    ):
        labels = batch["label"].to_numpy()
        gradient, margins = network.gradient(
            *teacher.vocabulary.padded(batch["ids"]), labels
        )
        lr = schedule.rate(step + (n_rows + len(labels) / 2) / options.batch_size)
        for start in range(0, len(gradient), _UPDATE_CHUNK_SIZE):
            chunk = slice(start, start + _UPDATE_CHUNK_SIZE)
            _adamw_step(state[:, chunk], gradient[chunk], decay[chunk], timestep, lr)
        n_rows += len(labels)
        signed_margins = np.where(labels, margins, -margins)
        metric_sums += (
            np.logaddexp(0, -signed_margins).sum(),
            ((margins > 0) == labels).sum(),
        )
    # Flush to zero: moments of unused word pieces would decay into subnormals, which are very slow.
    state[1, np.abs(state[1]) < 1e-30] = 0
    return n_rows, metric_sums


def _split_vector(values: np.ndarray) -> pa.Table:
    """Split a vector into rows of ``slice_no`` and ``entries``."""
    offsets = np.append(np.arange(0, len(values), _SLICE_SIZE), len(values))
    entries = pa.ListArray.from_arrays(offsets, values.astype(np.float32))
    return pa.table(
        {"slice_no": np.arange(len(entries), dtype=np.int32), "entries": entries}
    )


def _concat_slices(slices: pa.Table) -> np.ndarray:
    return np.concatenate(slices.sort_by("slice_no")["entries"].to_numpy())


def _serialize_slices(values: np.ndarray, size: int, n_rows: int) -> pa.RecordBatch:
    """Serialize a replica's vector into binary slices to avoid per-element overhead in Spark."""
    entries = [
        values[start : start + size].tobytes() for start in range(0, len(values), size)
    ]
    slice_no = np.arange(len(entries), dtype=np.int32)
    counts = pa.repeat(n_rows, len(entries))
    return pa.record_batch({"slice_no": slice_no, "entries": entries, "n_rows": counts})


def _average_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average one slice across replicas, weighted by each replica's review count."""
    total, n_rows = 0.0, 0
    for batch in batches:
        for entries, row_count in zip(batch["entries"], batch["n_rows"].to_pylist()):
            total += row_count * np.frombuffer(entries.as_buffer(), np.float32).astype(
                np.float64
            )
            n_rows += row_count
    if n_rows:
        entries = [(total / n_rows).astype(np.float32).tobytes()]
        slice_no = batch["slice_no"][:1]
        yield pa.record_batch(
            {"slice_no": slice_no, "entries": entries, "n_rows": [n_rows]}
        )


@dataclass(frozen=True)
class FinetuningDataset:
    """Encoded reviews in shared storage, partitioned by fold and bucket, with their schedule."""

    teacher: TransformerTeacher
    table: DataFrame
    schedule: TrainingSchedule

    @classmethod
    def of(
        cls, teacher: TransformerTeacher, reviews: DataFrame, options: FinetuneOptions
    ) -> FinetuningDataset:
        """Encode and stage already deduplicated reviews from the 'fit' and 'val' folds."""
        if not (n_fit := reviews.filter("fold = 'fit'").count()):
            raise ValueError("there are no labelled reviews to train the teacher on")
        schedule = TrainingSchedule(n_fit, options)
        n_buckets = schedule.n_rounds * _BUCKETS_PER_ROUND
        bucket = f"int(pmod(xxhash64(review_id, {literal(options.seed)}), {n_buckets})) AS bucket"
        bucketed = reviews.selectExpr("review_id", "label", "fold", bucket, "text")
        unpadded = replace(teacher.encoding, padding="none")
        encoded = encode(
            bucketed.repartitionById(n_buckets, "bucket"), teacher.vocabulary, unpadded
        )
        rows = encoded.selectExpr(
            "review_id", "label", "input_ids AS ids", "fold", "bucket"
        )
        return cls(teacher, files.stage_as_parquet(rows, ["fold", "bucket"]), schedule)

    def rounds(self, epoch: int) -> Iterator[DataFrame]:
        """Yield the training rows for each round of an epoch, one sorted partition per replica."""
        n_rounds = self.schedule.n_rounds
        n_replicas = self.schedule.n_replicas
        seed = self.schedule.options.seed
        hash_expr = f"xxhash64(review_id, {literal(seed)}, {epoch})"
        shard_exprs = (
            f"{hash_expr} AS draw",
            f"int(pmod({hash_expr}, {n_replicas})) AS replica",
        )
        shuffled = np.random.default_rng([seed, epoch]).permutation(
            n_rounds * _BUCKETS_PER_ROUND
        )
        for buckets in shuffled.reshape(n_rounds, -1):
            rows = self.table.filter(
                f"fold = 'fit' AND bucket IN ({', '.join(map(str, buckets))})"
            )
            shards = rows.selectExpr("*", *shard_exprs).repartitionById(
                n_replicas, "replica"
            )
            sorted_shards = shards.sortWithinPartitions("draw", "review_id")
            yield sorted_shards.select("review_id", "label", "ids")

    def _round(
        self, rows: DataFrame, state: np.ndarray, step: float
    ) -> tuple[np.ndarray, ...]:
        """Run one round; return the averaged state and the summed loss and correct predictions."""
        schedule = self.schedule
        slice_size = self.schedule.slice_size
        model_broadcast = rows.sparkSession.sparkContext.broadcast(
            (self.teacher, state)
        )

        def train_replica(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            teacher = model_broadcast.value[0]
            local_state = model_broadcast.value[1].copy()
            n_rows, sums = run_local_steps(
                teacher, local_state, batches, schedule, step
            )
            if n_rows:
                # Append mean loss and accuracy to the state so they are averaged along with it.
                values = np.concatenate(
                    [local_state.ravel(), sums / n_rows], dtype=np.float32
                )
                yield _serialize_slices(values, slice_size, n_rows)

        averaged = (
            rows.mapInArrow(train_replica, _SLICE_SCHEMA)
            .selectExpr("*", "spark_partition_id() AS replica")
            .repartitionById(math.ceil((state.size + 2) / slice_size), "slice_no")
            .sortWithinPartitions("replica")
            .mapInArrow(_average_replicas, _SLICE_SCHEMA)
            .toArrow()
        )
        model_broadcast.destroy()
        if not averaged.num_rows:
            return state, np.zeros(2)
        entries = averaged.sort_by("slice_no")["entries"].to_pylist()
        values = np.concatenate(
            [np.frombuffer(buffer, np.float32) for buffer in entries]
        )
        return (
            values[:-2].reshape(state.shape),
            values[-2:] * averaged["n_rows"][0].as_py(),
        )

    def epoch(
        self, state: np.ndarray, epoch: int
    ) -> tuple[np.ndarray, dict[str, float]]:
        """Train for one epoch on the 'fit' fold and return the updated state and metrics.

        Training metrics are measured just before each batch's update, so they need no extra pass.
        """
        totals = np.zeros(2)
        for round_no, rows in enumerate(self.rounds(epoch)):
            state, sums = self._round(
                rows, state, self.schedule.steps_before(epoch, round_no)
            )
            totals += sums
        if not np.isfinite(state).all():
            raise ValueError(
                f"training diverged in epoch {epoch}; lower the learning rate"
            )
        metrics = dict(
            zip(("train/loss", "train/acc"), (totals / self.schedule.n_fit).tolist())
        )
        if val := loss_and_accuracy(
            self._validation_margins(state[0]), ["fold"]
        ).first():
            metrics |= {"val/loss": val.log_loss, "val/acc": val.accuracy}
        return state, metrics

    def _validation_margins(self, weights: np.ndarray) -> DataFrame:
        teacher = self.teacher.with_weights(weights)

        def compute_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _rebatch(batches, _SCORING_BATCH_SIZE):
                logits = teacher.network(*teacher.vocabulary.padded(batch["ids"]))
                margins = pa.array(logits[:, 1] - logits[:, 0])
                yield batch.drop_columns("ids").append_column("margin", margins)

        rows = self.table.filter("fold = 'val'").select("fold", "label", "ids")
        return rows.mapInArrow(compute_margins, "fold string, label int, margin double")


def _load_latest_state(
    spark: SparkSession, folder: str, progress: Progress
) -> np.ndarray:
    last_epoch = len(progress.epochs) - 1
    weights = TransformerTeacher.load(spark, folder, last_epoch).network.weights
    moments = read_table(spark, progress.checkpoint(folder, last_epoch)[0], "moments")
    return np.vstack(
        [weights, _concat_slices(collect_bounded(moments, "moments")).reshape(2, -1)]
    )


def _pin_pretrained_model(
    spark: SparkSession, folder: str, start: TransformerTeacher
) -> None:
    """Save the encoder settings, or raise if an existing run used another model or settings."""
    path = f"{folder}/encoder.json"
    n_heads = start.network.n_heads
    encoder_settings = {"encoding": asdict(start.encoding), "n_heads": n_heads}
    settings = {"kind": _MODEL_KIND, "pretrained": start.name, **encoder_settings}
    if not files.exists(spark, path):
        files.replace_json(spark, path, settings)
    if files.read_json(spark, path) != settings:
        raise ValueError(f"{folder} was started from another teacher; use a new folder")


def finetune(
    start: TransformerTeacher,
    reviews: DataFrame,
    folder: str,
    options: FinetuneOptions,
    run_id: int,
) -> Progress:
    """Fine-tune all weights on the deduplicated 'fit' fold, with early stopping on the 'val' fold.

    Each epoch writes a checkpoint that includes the optimizer moments, so a resumed run matches an
    uninterrupted one exactly. A checkpoint contains the same three tables as a pretrained teacher
    and can itself be fine-tuned. Without validation reviews, all epochs run and the last is
    treated as the best.
    """
    spark = reviews.sparkSession
    _pin_pretrained_model(spark, folder, start)
    progress = Progress.load(spark, folder)
    if progress.is_finished(options):
        return progress
    if progress.epochs:
        state = _load_latest_state(spark, folder, progress)
    else:
        state = np.pad(start.network.weights[None], ((0, 2), (0, 0)))
    dataset = FinetuningDataset.of(start, reviews, options)
    word_pieces = start.vocabulary.table()

    while not progress.is_finished(options):
        state, metrics = dataset.epoch(state, len(progress.epochs))
        log.info("epoch %d: %s", len(progress.epochs), metrics)
        tables = start.with_weights(state[0]).network.tables()
        tables |= {
            "word_pieces": word_pieces,
            "moments": _split_vector(state[1:].ravel()),
        }
        progress = record_epoch(spark, folder, progress, metrics, state[0], tables)
        scalars = progress.scalar_log(run_id)
        files.write_small_table(spark, table_path(folder, "scalar_logs"), scalars)
    return progress

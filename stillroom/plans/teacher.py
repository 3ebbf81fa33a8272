"""Jobs that train a teacher, score the corpus with it and analyse its outputs."""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, replace

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from stillroom.functions.probability import sigmoid
from stillroom.functions.sql import quote_identifier
from stillroom.models.finetuning import TransformerTeacher, finetune
from stillroom.models.onnx_teacher import load_onnx_teacher
from stillroom.models.teacher import Progress, Teacher, load_teacher, train_teacher
from stillroom.operators import teacher_outputs
from stillroom.operators.corpus import deduplicate_reviews, select_fold_reviews
from stillroom.operators.metrics import calibration
from stillroom.operators.subwords import (
    BatchTeacher,
    WordPieces,
    build_piece_weight_teacher,
    score_batches,
)
from stillroom.options import DEFAULTS, Options
from stillroom.plans.inputs import JobInputs
from stillroom.sources import files
from stillroom.sources.run_options import pin_options
from stillroom.sources.stored import VersionedTable, store
from stillroom.sources.tables import create_local_df, read_stream, read_table
from stillroom.streaming.runner import for_each_batch

LOGIT_COLUMNS = (
    "double(logits[0]) AS logit_0",
    "double(logits[1]) AS logit_1",
    "int(logits[1] > logits[0]) AS teacher_class",
)

_BATCH_SCHEMA = """review_id bigint, label int, checkpoint_name string, logits array<double>,
    scored_at timestamp"""
_N_PROBES = 64


def _to_logits_table(scored_df: DataFrame, name: str) -> DataFrame:
    logits_df = scored_df.selectExpr(
        "* EXCEPT (logit_0, logit_1)", "array(logit_0, logit_1) AS logits"
    )
    return teacher_outputs.to_teacher_logit_rows(logits_df, name)


def write_test_results(scored_df: DataFrame, folder: str) -> None:
    """Write the test fold's loss and accuracy, computed from ``label`` and ``logits``."""
    margins_df = scored_df.filter("fold = 'test'").selectExpr(
        "*", *teacher_outputs.MARGIN_COLUMNS
    )
    row = teacher_outputs.loss_and_accuracy(margins_df, ["fold"]).first()
    metrics = {"test/loss": row.log_loss, "test/acc": row.accuracy} if row else {}
    files.write_json(scored_df.sparkSession, f"{folder}/test_results.json", metrics)


def load_best_teacher(spark: SparkSession, folder: str) -> Teacher | TransformerTeacher:
    """Load the best checkpoint from a training or fine-tuning run directory."""
    is_transformer = TransformerTeacher.is_saved_in(spark, folder)
    return (TransformerTeacher.load if is_transformer else load_teacher)(spark, folder)


def teacher_score(
    spark: SparkSession,
    data_dir: str,
    teacher_dir: str,
    out_dir: str | None = None,
    table: str = "reviews",
    id_column: str = "review_id",
    text_column: str = "text",
) -> DataFrame:
    """Score any table of ids and texts with the best checkpoint in a teacher's run directory.

    The logits in ``out_dir`` are fully overwritten, so two teachers' outputs never mix.
    """
    teacher = load_best_teacher(spark, teacher_dir)
    columns = (
        f"{quote_identifier(id_column)} AS review_id",
        f"{quote_identifier(text_column)} AS text",
    )
    scored_df = teacher.score(read_table(spark, data_dir, table).selectExpr(*columns))
    logits_df = _to_logits_table(scored_df, teacher.name).withColumnRenamed(
        "review_id", id_column
    )
    return store(logits_df, f"{files.output_dir(spark, out_dir)}/logits")


def _score_and_evaluate(
    inputs: JobInputs, folds_df: DataFrame, folder: str
) -> DataFrame:
    logits_df = teacher_score(inputs.spark, inputs.data_dir, folder, folder)
    labelled_df = deduplicate_reviews(folds_df, "fold", "label").join(
        logits_df, "review_id"
    )
    write_test_results(labelled_df, folder)
    return labelled_df


def train_and_evaluate(
    start: Teacher, inputs: JobInputs, folds_df: DataFrame, folder: str
) -> DataFrame:
    """Train a teacher and save it to ``folder`` with all reviews' logits and the test metrics.

    Returns the labelled reviews with their fold and ``logits``.
    """
    spark, options = inputs.spark, inputs.options
    pin_options(spark, folder, options)
    reviews_df = select_fold_reviews(folds_df, "fit", "val")
    train_teacher(start, reviews_df, folder, options.teacher, options.execution.run_id)
    return _score_and_evaluate(inputs, folds_df, folder)


def finetune_and_evaluate(
    start: TransformerTeacher, inputs: JobInputs, folds_df: DataFrame, folder: str
) -> DataFrame:
    """Fine-tune a pretrained transformer, then score and evaluate it as in ``train_and_evaluate``."""
    spark, options = inputs.spark, inputs.options
    pin_options(spark, folder, options)
    reviews_df = select_fold_reviews(folds_df, "fit", "val")
    finetune(start, reviews_df, folder, options.finetune, options.execution.run_id)
    return _score_and_evaluate(inputs, folds_df, folder)


def _epoch_columns(progress: Progress) -> tuple[str, str]:
    return (
        f"{progress.best_epoch} AS best_epoch",
        f"{len(progress.epochs)} AS epochs_run",
    )


def _train_and_report(
    start: Teacher, inputs: JobInputs, out_dir: str | None
) -> DataFrame:
    folder = files.output_dir(inputs.spark, out_dir)
    labelled_df = train_and_evaluate(start, inputs, inputs.folded(), folder)
    epoch_exprs = _epoch_columns(Progress.load(inputs.spark, folder))
    return labelled_df.selectExpr(
        "review_id", "fold", "label", *LOGIT_COLUMNS, *epoch_exprs
    )


def teacher_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Train a teacher from scratch with early stopping. A rerun resumes where training stopped."""
    inputs = JobInputs(spark, data_dir, options)
    return _train_and_report(Teacher.untrained(options.teacher), inputs, out_dir)


def teacher_tune_pieces(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Fine-tune the pretrained WordPiece weights on full texts, with early stopping."""
    tuning_options = replace(
        options.teacher, learning_rate=options.teacher.tuning_learning_rate
    )
    inputs = JobInputs(spark, data_dir, replace(options, teacher=tuning_options))
    return _train_and_report(Teacher.pretrained(inputs.word_pieces()), inputs, out_dir)


def teacher_finetune(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Fine-tune a pretrained transformer, and score the labelled reviews before and after.

    Training uses early stopping on the validation loss, and a rerun resumes where it stopped. The
    output directory holds the checkpoints, per-epoch logs, test results and the best checkpoint's
    logits for every review, so it can be used as ``data.teacher_dir`` in any distillation run.
    """
    inputs = JobInputs(spark, data_dir, options)
    folder = files.output_dir(spark, out_dir)
    pretrained = inputs.transformer()
    folds_df = inputs.folded()
    finetuned_df = finetune_and_evaluate(pretrained, inputs, folds_df, folder)
    baseline_logits_df = pretrained.logits(folds_df.select("review_id", "text"))
    baseline_df = deduplicate_reviews(
        baseline_logits_df, f"{sigmoid('(logit_1 - logit_0)')} AS start_prob_1"
    )
    output_exprs = (
        "start_prob_1",
        *LOGIT_COLUMNS,
        *_epoch_columns(Progress.load(spark, folder)),
    )
    return finetuned_df.join(baseline_df, "review_id").selectExpr(
        "review_id", "fold", "label", *output_exprs
    )


def _pin_teacher_fingerprint(
    spark: SparkSession, path: str, identity: dict, answers: list
) -> None:
    """Save the teacher's identity and probe logits on the first run; raise if they later differ."""
    if not files.exists(spark, path):
        files.write_json(spark, path, {**identity, "probe_logits": answers})
    saved_fingerprint = files.read_json(spark, path)
    saved_logits = saved_fingerprint.pop("probe_logits")
    if saved_fingerprint != identity or not np.allclose(
        saved_logits, answers, 1e-4, 1e-5, equal_nan=True
    ):
        raise ValueError(f"{path} records another teacher, vocabulary or encoding")


def _sha256(value: object) -> str:
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()


def teacher_batch_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = DEFAULTS,
    teacher: BatchTeacher | str | None = None,
    teacher_version: str | None = None,
) -> DataFrame:
    """Score every review once with a teacher and store the logits.

    ``teacher`` is a function of token ids and attention masks, a fine-tuning run directory (which
    includes its own tokenizer), or an ONNX model path; by default it is built from the WordPiece
    weights. The input files are read as a stream that commits and checkpoints each micro-batch,
    so a rerun scores only new files without rereading existing output.

    A rerun must use the same teacher, identified by a digest of all its weights. A function is
    identified by a hash of its pickled code and data, or by ``teacher_version`` if provided;
    set it for functions that load their weights externally.
    """
    out_dir = files.output_dir(spark, out_dir)
    if isinstance(teacher, str) and TransformerTeacher.is_saved_in(spark, teacher):
        finetuned = TransformerTeacher.load(spark, teacher)
        teacher, teacher_version, word_pieces = (
            finetuned.network,
            finetuned.name,
            finetuned.vocabulary.table(),
        )
        options = replace(options, encoding=finetuned.encoding)
    else:
        word_pieces = JobInputs(spark, data_dir).word_pieces()
    vocabulary = WordPieces.from_table(word_pieces)
    is_callable = callable(teacher)
    if is_callable:
        version = (
            teacher_version or hashlib.sha256(cloudpickle.dumps(teacher)).hexdigest()
        )
    elif teacher is None:
        teacher = build_piece_weight_teacher(word_pieces)
        version = _sha256(word_pieces.sort_by("piece_id").to_pydict())
    else:
        teacher, version = load_onnx_teacher(spark, teacher), files.digest(
            spark, teacher
        )

    def score(df: DataFrame) -> DataFrame:
        batch_size = options.teacher.batch_size
        return score_batches(df, vocabulary, teacher, options.encoding, batch_size)

    probe_logits = []
    if is_callable:
        pieces = sorted(vocabulary.ids)
        probes = [
            {"no": k, "text": " ".join(pieces[k::_N_PROBES][::-1])}
            for k in range(_N_PROBES)
        ]
        scored_probes_df = score(
            create_local_df(spark, probes, "no int, text string").coalesce(1)
        )
        probe_logits = [list(row[1:]) for row in sorted(scored_probes_df.collect())]
    tokenizer_info = {
        "vocabulary_sha256": _sha256(vocabulary.ids),
        "encoding": asdict(options.encoding),
    }
    _pin_teacher_fingerprint(
        spark,
        f"{out_dir}/teacher.json",
        {"version": version, **tokenizer_info},
        probe_logits,
    )

    logits_table = VersionedTable(
        spark,
        f"{out_dir}/logits",
        _BATCH_SCHEMA,
        lambda df: df.dropDuplicates(["review_id"]),
    ).owned()
    stream_df = read_stream(
        spark, data_dir, "reviews", options.execution.files_per_batch
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        logits_table.append(_to_logits_table(score(batch_df), "supplied"), batch_id)

    for_each_batch(
        stream_df.select("review_id", "label", "text"), out_dir, process_batch
    )
    return logits_table.read().selectExpr("review_id", "label", *LOGIT_COLUMNS)


def teacher_soft_targets(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Repair the latest logits and compute unscaled and temperature-scaled class probabilities.

    The scaled column is named after its temperature, or ``prob_soft`` if that is at most 1.
    """
    temperature = options.distill.temperature
    logits_df = read_table(spark, data_dir, "teacher_logits")
    soft_prob_column = (
        f"prob_t{temperature:g}".replace(".", "_") if temperature > 1 else "prob_soft"
    )
    targets_df = teacher_outputs.soft_targets(logits_df, temperature)
    return targets_df.withColumnsRenamed(
        {"prob": "prob_t1", "soft_prob": soft_prob_column}
    )


def teacher_logits_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, wrong-length and non-finite logits per checkpoint before distillation."""
    return teacher_outputs.audit_teacher_logits(
        read_table(spark, data_dir, "teacher_logits")
    )


def temperature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the teacher's confidence and entropy at each temperature from 1 to 10."""
    return teacher_outputs.softening_profile(JobInputs(spark, data_dir).margins())


def _load_checkpoint_margins(inputs: JobInputs, *splits: str) -> DataFrame:
    keys = ("checkpoint_name", "review_id")
    margins_df = teacher_outputs.get_latest_margins(
        inputs.table("teacher_logits"), keys
    )
    return margins_df.join(inputs.labelled(*splits), "review_id")


def teacher_checkpoint_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the teacher's checkpoints by log loss, separately for the training and test splits."""
    margins_df = _load_checkpoint_margins(JobInputs(spark, data_dir), "train", "test")
    metrics_df = teacher_outputs.loss_and_accuracy(
        margins_df, ["checkpoint_name", "split"]
    )
    rank_expr = "row_number() OVER (PARTITION BY split ORDER BY log_loss, checkpoint_name) AS place"
    return metrics_df.selectExpr("*", rank_expr)


def teacher_calibration(
    spark: SparkSession, data_dir: str, n_bins: int = 10
) -> DataFrame:
    """Compute binned calibration of each checkpoint's unscaled probabilities on the test set."""
    margins_df = _load_checkpoint_margins(JobInputs(spark, data_dir), "test")
    predictions_df = margins_df.selectExpr("*", f"{sigmoid('margin')} AS prob_1")
    return calibration(predictions_df, ["checkpoint_name"], n_bins)


def temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the temperature at which each checkpoint fits the training labels best."""
    margins_df = _load_checkpoint_margins(JobInputs(spark, data_dir), "train")
    return teacher_outputs.fit_temperature(margins_df, ["checkpoint_name"])

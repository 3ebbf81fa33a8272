"""Typed options for all jobs. Unknown names and invalid values raise errors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from typing import Any

TASKS = ("classification", "regression")
MODEL_TYPES = ("decision_tree", "random_forest", "linear", "svm", "naive_bayes")


def _validate_choice(section: object, name: str, *allowed: object) -> None:
    if getattr(section, name) not in allowed:
        raise ValueError(
            f"{name} must be one of {allowed}, not {getattr(section, name)!r}"
        )


def _validate_positive(section: object, *names: str) -> None:
    for name in names:
        value = getattr(section, name)
        if value is not None and not (isinstance(value, (int, float)) and value > 0):
            raise ValueError(f"{name} must be a positive number, not {value!r}")


def _validate_range(section: object, name: str, low: float, high: float) -> None:
    value = getattr(section, name)
    if not (isinstance(value, (int, float)) and low <= value <= high):
        raise ValueError(f"{name} must lie between {low} and {high}, not {value!r}")


@dataclass(frozen=True)
class DataOptions:
    """Options for selecting the input reviews and the teacher.

    If ``n_train`` or ``n_test`` is unset, the whole split is used. ``teacher_dir`` is the output
    folder of a teacher training or inference job, or a folder whose ``teacher_logits`` table
    overrides the data folder's. ``checkpoint_name`` filters that table to a single checkpoint.
    ``corpus_dir`` is the output folder of an ingestion job, whose bucketed corpus is read instead
    of the raw reviews.
    """

    seed: int = 42
    val_percent: int = 10
    n_train: int | None = None
    n_test: int | None = None
    teacher_dir: str | None = None
    checkpoint_name: str | None = None
    corpus_dir: str | None = None

    def __post_init__(self) -> None:
        _validate_range(self, "val_percent", 0, 100)
        _validate_positive(self, "n_train", "n_test")


@dataclass(frozen=True)
class CorpusOptions:
    """Table and column names for a corpus other than the reviews."""

    table: str = "documents"
    labels_table: str = "labels"
    logits_table: str = "document_logits"
    id_column: str = "doc_id"
    text_column: str = "text"
    label_column: str = "quality"


@dataclass(frozen=True)
class VectorizerOptions:
    """Term extraction options. If unset, ``stop_words`` is loaded from the table of that name."""

    max_features: int = 5000
    min_words: int = 1
    max_words: int = 2
    lowercase: bool = True
    stop_words: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        _validate_positive(self, "max_features", "max_words")
        _validate_range(self, "min_words", 1, self.max_words)
        _validate_choice(self, "lowercase", True, False)


@dataclass(frozen=True)
class EncodingOptions:
    """Length, truncation and padding of the teacher's subword sequences."""

    max_length: int = 128
    truncation: bool = True
    padding: str = "max_length"

    def __post_init__(self) -> None:
        _validate_range(self, "max_length", 2, 2**20)
        _validate_choice(self, "truncation", True, False)
        _validate_choice(self, "padding", "max_length", "longest", "none")


@dataclass(frozen=True)
class TeacherOptions:
    """Options for teacher training and inference.

    An epoch has ``steps_per_epoch`` steps, or more if a step would exceed ``max_step_rows``.
    ``warmup_epochs`` is how long the learning rate takes to peak. ``batch_size`` is the number of
    texts per inference call to a user-supplied teacher.
    """

    max_epochs: int = 10
    patience: int = 2
    steps_per_epoch: int = 3
    max_step_rows: int = 50_000
    batch_size: int = 64
    learning_rate: float = 0.6
    tuning_learning_rate: float = 0.015
    warmup_epochs: float = 0.25
    weight_decay: float = 0.05
    max_grad_norm: float = 1.0
    hash_bits: int = 18
    seed: int = 42

    def __post_init__(self) -> None:
        _validate_positive(
            self,
            "max_epochs",
            "patience",
            "steps_per_epoch",
            "batch_size",
            "max_grad_norm",
        )
        _validate_positive(
            self, "learning_rate", "tuning_learning_rate", "max_step_rows"
        )
        _validate_range(self, "warmup_epochs", 0, self.max_epochs)
        _validate_range(self, "weight_decay", 0, 1)
        _validate_range(self, "hash_bits", 4, 22)


@dataclass(frozen=True)
class FinetuneOptions:
    """Options for fine-tuning a pretrained transformer stored in ``model_dir`` or the data folder.

    Up to ``max_replicas`` replicas each process ``batch_size`` reviews per step and are averaged
    after about ``steps_per_round`` steps; a single replica is plain sequential AdamW. The learning
    rate and warmup are specified for one replica. With n replicas, each runs 1/n of the steps, so
    warmup is divided by n and the learning rate is scaled by ``min(n, max_rate_scale)``.
    """

    max_epochs: int = 10
    patience: int = 2
    batch_size: int = 16
    learning_rate: float = 1e-5
    warmup_steps: int = 500
    weight_decay: float = 0.1
    max_replicas: int = 1024
    max_rate_scale: float = 64
    steps_per_round: int = 64
    n_heads: int = 2
    model_dir: str | None = None
    seed: int = 42

    def __post_init__(self) -> None:
        _validate_positive(
            self, "max_epochs", "patience", "batch_size", "learning_rate"
        )
        _validate_positive(
            self, "max_replicas", "max_rate_scale", "steps_per_round", "n_heads"
        )
        _validate_range(self, "warmup_steps", 0, float("inf"))
        _validate_range(self, "weight_decay", 0, 1)


@dataclass(frozen=True)
class BoostingOptions:
    """Options for a boosted teacher. ``step_size`` is the shrinkage on each round's Newton step."""

    max_rounds: int = 10
    patience: int = 2
    trees_per_round: int = 48
    max_depth: int = 3
    min_samples_leaf: int = 5
    max_features: str | float | None = "sqrt"
    step_size: float = 0.5
    seed: int = 42

    def __post_init__(self) -> None:
        _validate_positive(
            self, "max_rounds", "patience", "trees_per_round", "max_depth"
        )
        _validate_positive(self, "min_samples_leaf", "step_size")


@dataclass(frozen=True)
class DistillOptions:
    """Distillation options. Teacher soft labels get weight ``alpha``, true labels ``1 - alpha``."""

    temperature: float = 4.0
    alpha: float = 0.5
    use_proba: bool = True
    balanced_weights: bool = True
    task: str = "classification"
    keep_text: bool = True

    def __post_init__(self) -> None:
        _validate_range(self, "alpha", 0, 1)
        _validate_choice(self, "task", *TASKS)
        for flag in ("use_proba", "balanced_weights", "keep_text"):
            _validate_choice(self, flag, True, False)


@dataclass(frozen=True)
class StudentOptions:
    """The student's model type and hyperparameters; each type reads only its own group."""

    model_type: str = "decision_tree"
    class_weight: str | None = None
    seed: int = 42
    # Trees and forests. max_features is 'sqrt', 'log2', a count, a fraction, or None for all.
    criterion: str = "gini"
    max_depth: int = 8
    min_samples_split: int = 20
    min_samples_leaf: int = 10
    max_features: str | float | None = "sqrt"
    max_bins: int = 32
    n_estimators: int = 100
    # Linear models; c and max_iter apply to support vector machines too.
    c: float = 1.0
    penalty: str = "l2"
    l1_ratio: float = 0.5
    ridge_alpha: float = 1.0
    max_iter: int = 1000
    # Support vector machines. gamma is 'scale', 'auto' or a number.
    kernel: str = "rbf"
    degree: int = 3
    gamma: str | float = "scale"
    coef0: float = 0.0
    epsilon: float = 0.1
    n_landmarks: int = 128
    # Classifier probabilities are calibrated on out-of-fold margins, or on training margins with
    # one fold. Without rising_curve they may decrease as the margin increases, if that fits better.
    calibration_folds: int = 5
    rising_curve: bool = True
    # Naive Bayes.
    var_smoothing: float = 1e-9

    def __post_init__(self) -> None:
        _validate_choice(self, "model_type", *MODEL_TYPES)
        _validate_choice(self, "class_weight", None, "balanced")
        _validate_choice(self, "criterion", "gini", "entropy")
        _validate_choice(self, "penalty", "l2", "l1", "elasticnet", "none")
        _validate_choice(self, "kernel", "linear", "rbf", "poly", "sigmoid")
        _validate_range(self, "max_depth", 0, 1000)
        _validate_range(self, "max_bins", 2, 1024)
        _validate_range(self, "l1_ratio", 0, 1)
        _validate_range(self, "epsilon", 0, 1)
        _validate_range(self, "ridge_alpha", 0, float("inf"))
        _validate_range(self, "n_landmarks", 1, 4096)
        _validate_range(self, "calibration_folds", 1, 100)
        _validate_positive(
            self,
            "min_samples_split",
            "min_samples_leaf",
            "n_estimators",
            "c",
            "max_iter",
        )
        _validate_positive(self, "degree", "var_smoothing")
        if self.max_features not in ("sqrt", "log2"):
            _validate_positive(self, "max_features")
        if self.gamma not in ("scale", "auto"):
            _validate_positive(self, "gamma")


@dataclass(frozen=True)
class ExecutionOptions:
    """Batching and parallelism options, and the run ID for logging. These never affect a model."""

    files_per_batch: int = 1000
    concurrent_fits: int = 6
    run_id: int = 0
    # Bucket count for a new corpus table; defaults to the session's number of shuffle partitions.
    n_buckets: int | None = None

    def __post_init__(self) -> None:
        _validate_positive(self, "files_per_batch", "concurrent_fits", "n_buckets")


@dataclass(frozen=True)
class Options:
    """Top-level container for all option sections."""

    data: DataOptions = DataOptions()
    corpus: CorpusOptions = CorpusOptions()
    vectorizer: VectorizerOptions = VectorizerOptions()
    encoding: EncodingOptions = EncodingOptions()
    teacher: TeacherOptions = TeacherOptions()
    finetune: FinetuneOptions = FinetuneOptions()
    boosting: BoostingOptions = BoostingOptions()
    distill: DistillOptions = DistillOptions()
    student: StudentOptions = StudentOptions()
    execution: ExecutionOptions = ExecutionOptions()

    def override(self, **sections: Mapping[str, Any]) -> Options:
        """Return a copy with some values replaced, as in ``override(distill={"alpha": 1})``."""
        _validate_option_names(self, sections, "")
        updated_sections = {}
        for name, values in sections.items():
            _validate_option_names(getattr(self, name), values, f"{name}.")
            values = {
                key: tuple(v) if isinstance(v, list) else v for key, v in values.items()
            }
            updated_sections[name] = replace(getattr(self, name), **values)
        return replace(self, **updated_sections)


def _validate_option_names(
    section: object, overrides: Mapping[str, Any], prefix: str
) -> None:
    valid_names = [field.name for field in fields(section)]
    for name in overrides:
        if name not in valid_names:
            raise ValueError(
                f"unknown option {prefix}{name}; choose from {', '.join(valid_names)}"
            )


DEFAULTS = Options()

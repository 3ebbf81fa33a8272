"""Fit student models by type, and save and load them with their vectorizer.

Tree and linear models are saved as the ``saved_nodes`` and ``saved_weights`` tables, so scoring and
inspection jobs can read a new student's folder without special handling. Non-binary models use
``class_nodes`` and ``class_weights`` instead, which store a list per node or term.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from stillroom.functions.sql import literal_list
from stillroom.models.base import Student, TrainingSet, score_students
from stillroom.models.class_svm import MulticlassSvmStudent, fit_class_svm
from stillroom.models.forest import Forest, TreeStudent
from stillroom.models.linear import LinearStudent, fit_logistic, fit_ridge
from stillroom.models.multinomial import MultinomialStudent, fit_multinomial
from stillroom.models.naive_bayes import (
    NaiveBayesStudent,
    MulticlassNaiveBayesStudent,
    fit_class_bayes,
    fit_naive_bayes,
)
from stillroom.models.svm import SvmStudent, fit_svm
from stillroom.models.tree_growth import grow_forests
from stillroom.operators.vectorizer import Vectorizer
from stillroom.options import StudentOptions
from stillroom.sources import files
from stillroom.sources.stored import new_version, resolve
from stillroom.sources.tables import collect_bounded, read_table, table_path

log = logging.getLogger(__name__)

TREE_TYPES = ("decision_tree", "random_forest")
# The model_id used for a student saved in its own folder.
OWN_ID = "student"


def get_model_params(options: StudentOptions, task: str) -> dict[str, Any]:
    """Return the hyperparameters that apply to the configured model type and task."""
    tree_params = (
        "max_depth min_samples_split min_samples_leaf max_features max_bins seed"
    )
    svm_params = "c kernel gamma degree coef0 n_landmarks max_iter seed"
    classifier_params, regressor_params = {
        "decision_tree": (f"{tree_params} criterion", tree_params),
        "random_forest": (
            f"n_estimators {tree_params} criterion",
            f"n_estimators {tree_params}",
        ),
        "linear": ("c penalty l1_ratio max_iter", "ridge_alpha max_iter"),
        "svm": (f"{svm_params} calibration_folds", f"{svm_params} epsilon"),
        "naive_bayes": ("var_smoothing", ""),
    }[options.model_type]
    names = (
        f"{classifier_params} class_weight"
        if task == "classification"
        else regressor_params
    )
    return {name: getattr(options, name) for name in names.split()}


def DEFAULT_MODEL_ID(
    training: TrainingSet, options: StudentOptions, task: str
) -> Student:
    """Fit the student configured by ``options``. Class weights apply to classifiers only."""
    student = _fit_by_model_type(training, options, task)
    student.settings = get_model_params(options, task)
    if not student.converged:
        log.warning(
            "the %s fit ran into max_iter=%d", options.model_type, options.max_iter
        )
    return student


def fit_tree_grid(
    training: TrainingSet, param_grid: Sequence[StudentOptions], task: str
) -> list[TreeStudent]:
    """Fit tree students that differ only in depth, split size and leaf size, sharing data passes.

    Only the least constrained model is grown per leaf size; the others are pruned from it. Each
    predicts the same as the result of ``DEFAULT_MODEL_ID``, but numbers its nodes differently.
    """
    training, base_options = _prepare_for_task(training, param_grid[0], task)
    grow_options = replace(
        base_options,
        max_depth=max(opts.max_depth for opts in param_grid),
        min_samples_split=min(opts.min_samples_split for opts in param_grid),
    )
    leaf_sizes = sorted({opts.min_samples_leaf for opts in param_grid})
    forests = grow_forests(
        training, [replace(grow_options, min_samples_leaf=n) for n in leaf_sizes]
    )

    def build_pruned_student(opts: StudentOptions) -> TreeStudent:
        forest = forests[leaf_sizes.index(opts.min_samples_leaf)]
        student = TreeStudent(
            opts.model_type, task, forest.top(opts.max_depth, opts.min_samples_split)
        )
        student.settings = get_model_params(opts, task)
        return student

    return list(map(build_pruned_student, param_grid))


def _prepare_for_task(
    training: TrainingSet, options: StudentOptions, task: str
) -> tuple[TrainingSet, StudentOptions]:
    if task == "classification":
        return (
            training.balanced() if options.class_weight == "balanced" else training
        ), options
    if training.n_classes != 2:
        raise ValueError("only classifiers take other than two classes")
    return training, replace(options, criterion="gini")


def _fit_by_model_type(
    training: TrainingSet, options: StudentOptions, task: str
) -> Student:
    is_classifier = task == "classification"
    training, options = _prepare_for_task(training, options, task)
    if options.model_type in TREE_TYPES:
        [forest] = grow_forests(training, [options])
        return TreeStudent(options.model_type, task, forest)
    if training.n_classes != 2:
        fit_fns = {
            "linear": fit_multinomial,
            "svm": fit_class_svm,
            "naive_bayes": fit_class_bayes,
        }
        return fit_fns[options.model_type](training, options)
    if options.model_type == "linear":
        return (
            fit_logistic(training, options)
            if is_classifier
            else fit_ridge(training, options)
        )
    if options.model_type == "svm":
        return fit_svm(training, options, task)
    if not is_classifier:
        raise ValueError("naive Bayes cannot do the regression task")
    return fit_naive_bayes(training, options)


def save_student(
    spark: SparkSession, folder: str, student: Student, feature_ids: np.ndarray
) -> None:
    """Write a student's tables and manifest. ``feature_ids`` is indexed by vector position."""
    for name, table in student.tables(OWN_ID, feature_ids).items():
        files.write_small_table(spark, table_path(folder, name), table)
    files.write_json(spark, f"{folder}/student.json", student.describe())


def load_student(spark: SparkSession, folder: str, feature_ids: np.ndarray) -> Student:
    """Load a student written by ``save_student``."""
    manifest = files.read_json(spark, f"{folder}/student.json")
    model_type = manifest["model_type"]
    task = manifest.get("task")
    is_binary = manifest.get("n_classes", 2) == 2

    def load_table(name: str) -> pa.Table:
        return collect_bounded(read_table(spark, folder, name), "model parameters")

    def load_with_positions(name: str) -> tuple[pa.Table, np.ndarray]:
        rows = load_table(name)
        return (
            rows,
            pc.index_in(rows["feature_id"], pa.array(feature_ids))
            .fill_null(-1)
            .to_numpy(),
        )

    if model_type in TREE_TYPES:
        forest = Forest.from_nodes(
            *load_with_positions("saved_nodes" if is_binary else "class_nodes")
        )
        student = TreeStudent(model_type, task, forest)
    elif model_type == "linear" and is_binary:
        student = LinearStudent.from_weights(
            *load_with_positions("saved_weights"), len(feature_ids)
        )
    elif model_type == "linear":
        student = MultinomialStudent.from_weights(*load_with_positions("class_weights"))
    elif model_type == "svm" and is_binary:
        student = SvmStudent.from_machine(load_table("saved_machine"), task)
    elif model_type == "svm":
        student = MulticlassSvmStudent.from_machines(load_table("class_machines"))
    elif model_type == "naive_bayes" and is_binary:
        student = NaiveBayesStudent.from_moments(
            *load_with_positions("saved_moments"), manifest["prior_1"]
        )
    elif model_type == "naive_bayes":
        priors = [
            manifest[f"prior_{class_idx}"] for class_idx in range(manifest["n_classes"])
        ]
        student = MulticlassNaiveBayesStudent.from_moments(
            *load_with_positions("class_moments"), priors
        )
    else:
        raise ValueError(f"{folder} holds a student of the unknown type {model_type!r}")
    student.settings = manifest.get("settings", {})
    student.converged = manifest.get("converged", True)
    student.classes = tuple(manifest.get("classes", ()))
    return student


@dataclass(frozen=True)
class ModelStore:
    """A folder of saved students and their vectorizer. Loaded students are keyed by model ID."""

    spark: SparkSession
    folder: str
    vectorizer: Vectorizer

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, vectorizer_path: str | None = None
    ) -> ModelStore:
        """Open the store, loading the vectorizer from ``vectorizer_path`` or the model folder."""
        folder = resolve(spark, path)
        return cls(spark, folder, Vectorizer.load(spark, vectorizer_path or folder))

    def trees(self, *model_types: str) -> dict[str, TreeStudent]:
        """Load the trees or forests of the given model types."""
        nodes_df = read_table(self.spark, self.folder, "saved_nodes")
        filtered_df = nodes_df.filter(f"model_type IN ({literal_list(model_types)})")
        return {
            model_id: TreeStudent(
                nodes["model_type"][0].as_py(),
                nodes["task_type"][0].as_py(),
                Forest.from_nodes(
                    nodes, self.vectorizer.positions(nodes["feature_id"])
                ),
            )
            for model_id, nodes in _group_by_model(filtered_df)
        }

    def linear(self) -> dict[str, LinearStudent]:
        """Load the logistic and ridge regression students."""
        weights_df = read_table(self.spark, self.folder, "saved_weights")
        return {
            model_id: LinearStudent.from_weights(
                weights,
                self.vectorizer.positions(weights["feature_id"]),
                self.vectorizer.size,
            )
            for model_id, weights in _group_by_model(weights_df)
        }

    def own_student(self) -> dict[str, Student]:
        """Load the student, of any type, written by ``TextModel.save``. Empty if there is none."""
        if not files.exists(self.spark, f"{self.folder}/student.json"):
            return {}
        return {
            OWN_ID: load_student(self.spark, self.folder, self.vectorizer.feature_ids)
        }

    def all_students(self) -> dict[str, Student]:
        """Load every student in the folder."""
        if students := self.own_student():
            return students
        if files.exists(self.spark, table_path(self.folder, "saved_nodes")):
            students |= self.trees(*TREE_TYPES)
        if files.exists(self.spark, table_path(self.folder, "saved_weights")):
            students |= self.linear()
        return students


def _group_by_model(df: DataFrame) -> Iterator[tuple[str, pa.Table]]:
    table = collect_bounded(df, "model parameters").sort_by("model_id")
    start = 0
    for group in pc.value_counts(table["model_id"]).to_pylist():
        yield group["values"], table.slice(start, group["counts"])
        start += group["counts"]


@dataclass(frozen=True)
class TextModel:
    """A student model and the vectorizer that produces its features."""

    vectorizer: Vectorizer
    student: Student

    def score(self, documents_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Replace ``text`` with ``extra_cols`` and the predicted probabilities and class."""
        # Linear students score in the JVM, so the whole query plan can avoid Python workers.
        in_jvm = isinstance(self.student, LinearStudent)
        transform = (
            self.vectorizer.transform if in_jvm else self.vectorizer.transform_batches
        )
        return self.student.score(transform(documents_df), *extra_cols)

    def term_importances(self) -> pa.Table | None:
        """Return all terms by descending importance, or None if the model has no importances."""
        importances = self.student.importances(self.vectorizer.size)
        if importances is None:
            return None
        order = np.argsort(-importances, kind="stable")
        terms = self.vectorizer.vocabulary["term"]
        return pa.table({"term": terms.take(order), "importance": importances[order]})

    def digest(self) -> str:
        """Return a SHA-256 hash of all settings, terms and parameters that affect the scores."""
        tables = self.student.tables(OWN_ID, self.vectorizer.feature_ids)
        contents = [
            table.to_pydict()
            for table in (self.vectorizer.vocabulary, *tables.values())
        ]
        payload = self.vectorizer.options, self.student.describe(), contents
        return hashlib.sha256(repr(payload).encode()).hexdigest()

    def save(self, spark: SparkSession, path: str) -> str:
        """Save a new version under ``path``, with readable summaries, and return its folder."""
        student = self.student
        with new_version(spark, path) as folder:
            self.vectorizer.save(spark, folder)
            if (importances := self.term_importances()) is not None:
                files.write_small_table(
                    spark, table_path(folder, "term_importances"), importances
                )
            if student.model_type == "decision_tree":
                text = student.forest.text(self.vectorizer.terms, student.classes)
                files.write_bytes(spark, f"{folder}/tree.txt", f"{text}\n".encode())
            save_student(spark, folder, student, self.vectorizer.feature_ids)
        return folder

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextModel:
        """Load a model from the output of ``save``, a run folder or an export."""
        student_dir = f"{resolve(spark, path)}/student"
        store = ModelStore.open(
            spark, student_dir if files.exists(spark, student_dir) else path
        )
        students = store.own_student()
        if OWN_ID not in students:
            raise FileNotFoundError(f"no saved student in {store.folder}")
        return cls(store.vectorizer, students[OWN_ID])


def score_models(
    documents_df: DataFrame, models: Mapping[str, TextModel], *extra_cols: str
) -> DataFrame:
    """Return scores per document and ``model_id``. Models with equal vectorizers share one pass."""
    groups: list[tuple[Vectorizer, dict[str, Student]]] = []
    for model_id, model in models.items():
        students = next(
            (group for vec, group in groups if vec == model.vectorizer), None
        )
        if students is None:
            groups.append((model.vectorizer, students := {}))
        students[model_id] = model.student
    scored_dfs = (
        score_students(vec.transform_batches(documents_df), group, *extra_cols)
        for vec, group in groups
    )
    return reduce(DataFrame.union, scored_dfs)


def require_saved_model(spark: SparkSession, path: str) -> str:
    """Return the model folder for ``path``, raising if the student or vectorizer is missing."""
    folder = resolve(spark, path)
    for required_path in (f"{folder}/student.json", table_path(folder, "saved_terms")):
        if not files.exists(spark, required_path):
            raise FileNotFoundError(required_path)
    return folder

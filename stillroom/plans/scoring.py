"""Scoring, explanation and comparison jobs for saved student models. No models are fitted here.

``model_dir`` is the directory of the saved vectorizer and students. It defaults to ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillroom.functions.sql import to_columns, literal
from stillroom.models import inspection
from stillroom.models.base import score_students
from stillroom.models.catalog import ModelStore
from stillroom.models.linear import score_linear
from stillroom.models.sparse import map_features
from stillroom.operators.fidelity import (
    AGREEMENT,
    EMPTY_SIDE_METRICS,
    build_evaluation_report,
    compare_teacher_and_student,
    with_teacher_predictions,
)
from stillroom.operators.metrics import histogram
from stillroom.options import DEFAULTS, Options
from stillroom.plans.inputs import JobInputs
from stillroom.sources import files
from stillroom.sources.stored import VersionedTable, resolve, store
from stillroom.sources.tables import create_local_df, read_optional_table, read_table


def _featurize_reviews(
    spark: SparkSession, data_dir: str, saved: ModelStore
) -> DataFrame:
    """Vectorize all reviews without a shuffle.

    Duplicate rows get identical scores, so callers can deduplicate after scoring.
    """
    reviews_df = read_table(spark, data_dir, "reviews").select("review_id", "text")
    return saved.vectorizer.transform(reviews_df)


def tree_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write each saved tree's prediction for every review, with the terms on its decision path."""
    saved = ModelStore.open(spark, model_dir or data_dir)
    trees = saved.trees("decision_tree")
    nodes_df, _, terms_df = _read_model_tables(spark, saved.folder)
    paths_df = inspection.rules(nodes_df, terms_df).select("leaf_id", "terms")
    predictions_df = (
        score_students(
            _featurize_reviews(spark, data_dir, saved), trees, "leaf_id", "path_length"
        )
        .distinct()
        .join(paths_df, "leaf_id")
        .selectExpr(
            "model_id",
            "review_id",
            "leaf_id",
            "prob_1",
            "student_class",
            "path_length",
            "terms AS path_terms",
        )
    )
    return store(predictions_df, f"{files.output_dir(spark, out_dir)}/predictions")


def forest_score(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every review with each saved random forest."""
    saved = ModelStore.open(spark, model_dir or data_dir)
    features_df = _featurize_reviews(spark, data_dir, saved)
    scored_df = score_students(
        features_df, saved.trees("random_forest"), "votes_1"
    ).distinct()
    return scored_df.selectExpr(
        "model_id", "review_id", "prob_1", "student_class", "votes_1"
    )


def linear_score(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every review with each saved logistic or ridge student."""
    saved = ModelStore.open(spark, model_dir or data_dir)
    scored_df = score_linear(
        _featurize_reviews(spark, data_dir, saved), saved.linear(), "raw_score"
    )
    return scored_df.selectExpr(
        "scored_by AS model_id", "* EXCEPT (scored_by)"
    ).distinct()


def linear_explanations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, n_terms: int = 5
) -> DataFrame:
    """Return the top contributing terms for each prediction of the saved linear students."""
    saved = ModelStore.open(spark, model_dir or data_dir)
    students = saved.linear()
    top_df = map_features(
        _featurize_reviews(spark, data_dir, saved),
        lambda batch: (
            {"model_id": model_id, **student.explain(batch, n_terms)}
            for model_id, student in students.items()
        ),
        "model_id string, place int, position int, contribution double",
    )
    top_terms_df = top_df.distinct().join(
        F.broadcast(saved.vectorizer.lookup(spark)), "position"
    )
    return top_terms_df.selectExpr(
        "model_id", "review_id", "place", "term", "contribution"
    )


def _read_model_tables(
    spark: SparkSession, model_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    resolved_dir = resolve(spark, model_dir)
    nodes_df = read_optional_table(spark, resolved_dir, "saved_nodes")
    weights_df = read_optional_table(spark, resolved_dir, "saved_weights")
    return nodes_df, weights_df, read_table(spark, resolved_dir, "saved_terms")


def tree_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_id: str | None = None,
) -> DataFrame:
    """Extract rules from all saved decision trees, or only ``model_id``, and write them as text."""
    nodes_df, _, terms_df = _read_model_tables(spark, data_dir)
    if model_id is not None:
        nodes_df = nodes_df.filter(
            f"model_id = {literal(model_id)} AND model_type = 'decision_tree'"
        )
        if nodes_df.isEmpty():
            raise ValueError(
                f"{model_id!r} is no saved decision tree, so it has no rules"
            )
    table = VersionedTable(
        spark, f"{files.output_dir(spark, out_dir)}/trees", file_format="text"
    )
    table.replace(
        inspection.render_trees(nodes_df, terms_df), partition_by=["model_id"]
    )
    return inspection.rules(nodes_df, terms_df)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank terms by feature importance for each saved tree, forest and linear student."""
    return inspection.importances(*_read_model_tables(spark, data_dir))


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and structure of every saved student."""
    nodes_df, weights_df, _ = _read_model_tables(spark, data_dir)
    return inspection.shapes(nodes_df, weights_df)


def path_length_histogram(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, n_bins: int = 30
) -> DataFrame:
    """Compute a histogram of decision path lengths on the test set for each saved tree."""
    saved = ModelStore.open(spark, model_dir or data_dir)
    test_df = saved.vectorizer.transform(
        JobInputs(spark, data_dir).labelled("test").select("text")
    )
    lengths_df = score_students(test_df, saved.trees("decision_tree"), "path_length")
    return histogram(lengths_df, ["model_id"], "path_length", n_bins).selectExpr(
        "model_id",
        "bin_no",
        "bin_start",
        "bin_end",
        "n AS n_reviews",
        "low AS min_length",
        "high AS max_length",
        "mean AS mean_length",
        "median AS median_length",
    )


def leaf_fidelity(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Compute teacher agreement on the current corpus for every leaf of the saved trees."""
    inputs = JobInputs(spark, data_dir)
    saved = ModelStore.open(spark, model_dir or data_dir)
    trees = saved.trees("decision_tree")
    scored_df = score_students(
        _featurize_reviews(spark, data_dir, saved), trees, "leaf_id"
    )
    scored_df = scored_df.distinct().join(inputs.margins(), "review_id")
    leaf_metrics_df = (
        with_teacher_predictions(scored_df, options.distill.temperature)
        .groupBy("leaf_id")
        .agg(
            *to_columns(
                "count(*) AS n", "avg(teacher_prob_1) AS teacher_prob_1", AGREEMENT
            )
        )
    )
    nodes_df = read_table(spark, saved.folder, "saved_nodes").withColumnRenamed(
        "node_id", "leaf_id"
    )
    leaves_df = nodes_df.filter("is_leaf AND model_type = 'decision_tree'")
    return leaves_df.join(leaf_metrics_df, "leaf_id", "left").selectExpr(
        "model_id",
        "leaf_id",
        "mean_target AS prob_1",
        "coalesce(n, 0) AS n",
        "teacher_prob_1",
        "agreement",
    )


def _build_test_set(inputs: JobInputs, saved: ModelStore) -> DataFrame:
    test_df = inputs.labelled("test").join(inputs.margins(), "review_id")
    return saved.vectorizer.transform(test_df.selectExpr("label", "margin", "text"))


def saved_model_leaderboard(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank all saved students on the same test set and report their accuracy gap to the teacher."""
    inputs = JobInputs(spark, data_dir)
    saved = ModelStore.open(spark, model_dir or data_dir)
    students = saved.all_students()
    scored_df = with_teacher_predictions(
        score_students(_build_test_set(inputs, saved), students), 1
    )
    metrics_df = scored_df.groupBy("model_id").agg(
        *to_columns(
            "count(*) AS n",
            "count_if(student_class = label) / count(*) AS accuracy",
            "count_if(teacher_class = label) / count(*) AS teacher_accuracy",
            AGREEMENT,
        )
    )
    # The unpartitioned window is safe: there is only one row per student loaded in memory.
    return metrics_df.selectExpr(
        "* EXCEPT (agreement)",
        "teacher_accuracy - accuracy AS accuracy_gap",
        "agreement",
        "row_number() OVER (ORDER BY accuracy DESC, agreement DESC, model_id) AS place",
    )


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = DEFAULTS,
    teacher_dir: str | None = None,
    model_dir: str | None = None,
    vectorizer_dir: str | None = None,
) -> DataFrame:
    """Compare saved students with the teacher on the test set, and write a JSON report for each.

    If a job saved a single student of any type in the model directory, evaluate that student.
    Otherwise, evaluate the directory's decision trees.
    """
    saved = ModelStore.open(spark, model_dir or data_dir, vectorizer_dir)
    students = saved.own_student() or saved.trees("decision_tree")
    if not students:
        raise FileNotFoundError(f"no saved student in {saved.folder}")
    inputs = JobInputs(spark, data_dir, options).taught_by(teacher_dir)
    scored_df = score_students(_build_test_set(inputs, saved), students)
    metrics_df = compare_teacher_and_student(scored_df, ["model_id"])
    metrics = {(row.model_id, row.side): row.asDict() for row in metrics_df.collect()}
    out_dir = files.output_dir(spark, out_dir)
    rows = []
    for model_id in students:
        side_metrics = [
            metrics.get(
                (model_id, side),
                {"model_id": model_id, "side": side, **EMPTY_SIDE_METRICS},
            )
            for side in ("teacher", "student")
        ]
        path = f"{out_dir}/{files.sanitize_file_name(model_id)}/evaluation_report.json"
        files.write_json(spark, path, build_evaluation_report(side_metrics))
        rows += side_metrics
    return create_local_df(spark, rows, metrics_df.schema)

"""Inspect saved student models: decision rules, feature importances and model sizes.

These functions run on the saved tables, partitioned by model or tree, so any number of students
can be compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stillroom.functions.sql import to_columns
from stillroom.models.forest import RULES_SCHEMA, Forest


def _nodes_to_forest(nodes: pa.Table) -> Forest:
    """Build a forest with row numbers as feature indices, so terms can be looked up by row."""
    return Forest.from_nodes(nodes, np.arange(nodes.num_rows))


def _join_term_names(nodes: DataFrame, terms: DataFrame) -> DataFrame:
    trees = nodes.filter("model_type = 'decision_tree'")
    return trees.join(terms.selectExpr("feature_id", "term"), "feature_id", "left")


def rules(nodes: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one rule per leaf of each decision tree, with the leaf's class weights."""

    def extract_rules(tree: pa.Table) -> pa.Table:
        return _nodes_to_forest(tree).rules(tree["term"].to_pylist())

    paths = (
        _join_term_names(nodes, terms)
        .groupBy("model_id")
        .applyInArrow(extract_rules, RULES_SCHEMA)
    )
    return paths.join(
        nodes.withColumnRenamed("node_id", "leaf_id"), "leaf_id"
    ).selectExpr(
        "model_id",
        "leaf_id",
        "size(terms) AS depth",
        "terms",
        "thresholds",
        "turns",
        "n_samples",
        "weight * (1D - mean_target) AS weight_0",
        "weight * mean_target AS weight_1",
        "int(mean_target > 0.5D) AS student_class",
    )


def render_trees(nodes: DataFrame, terms: DataFrame) -> DataFrame:
    """Render each decision tree as indented text in a ``text`` column."""

    def render_tree(tree: pa.Table) -> pa.Table:
        text = _nodes_to_forest(tree).text(tree["term"].to_pylist())
        return pa.table({"model_id": tree["model_id"][:1], "text": [text]})

    trees = _join_term_names(nodes, terms).groupBy("model_id")
    return trees.applyInArrow(render_tree, "model_id string, text string")


def importances(nodes: DataFrame, weights: DataFrame, terms: DataFrame) -> DataFrame:
    """Rank each model's terms by normalised impurity decrease or by absolute coefficient."""
    splits = nodes.filter("NOT is_leaf")
    for side in ("left", "right"):
        children = nodes.selectExpr(
            f"node_id AS {side}_id", f"weight * impurity AS {side}_mass"
        )
        splits = splits.join(children, f"{side}_id")
    tree_scores = (
        splits.selectExpr("*", "weight * impurity - left_mass - right_mass AS gain")
        .filter("gain > 0")
        .repartition("model_id")
        .selectExpr(
            "*",
            "gain / sum(gain) OVER (PARTITION BY model_id, tree_no) AS share",
            "dense_rank() OVER (PARTITION BY model_id ORDER BY tree_no) AS tree_place",
        )
        .selectExpr("*", "max(tree_place) OVER (PARTITION BY model_id) AS n_trees")
        .groupBy("model_id", "feature_id")
        .agg(*to_columns("sum(share) / max(n_trees) AS importance"))
    )
    linear_scores = weights.filter("coef != 0").selectExpr(
        "model_id", "feature_id", "abs(coef)"
    )
    window = "PARTITION BY model_id ORDER BY round(importance, 12) DESC, term"
    return (
        tree_scores.union(linear_scores)
        .join(terms, "feature_id")
        .selectExpr(
            "model_id", "term", "importance", f"row_number() OVER ({window}) AS place"
        )
    )


def shapes(nodes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each model's tree, node, leaf and feature counts and its maximum depth."""

    def summarise_model(model: pa.Table) -> pa.Table:
        forest = _nodes_to_forest(model)
        split_features = model["feature_id"].to_numpy()[~forest.is_leaf]
        return pa.table(
            {
                **{
                    name: model[name][:1]
                    for name in ("model_id", "model_type", "task_type")
                },
                "n_trees": [forest.n_trees],
                "n_nodes": [model.num_rows],
                "n_leaves": [model.num_rows - len(split_features)],
                "max_depth": forest.depth.max(keepdims=True),
                "n_features": [len(np.unique(split_features))],
            }
        )

    schema = """model_id string, model_type string, task_type string, n_trees bigint,
        n_nodes bigint, n_leaves bigint, max_depth int, n_features bigint"""
    linear_stats = weights.groupBy("model_id", "task_type").agg(
        *to_columns(
            "if(task_type = 'classification', 'logistic', 'ridge') || '_regression' AS model_type",
            "count_if(feature_id IS NOT NULL AND coef != 0) AS n_features",
        )
    )
    tree_stats = nodes.groupBy("model_id").applyInArrow(summarise_model, schema)
    return tree_stats.unionByName(linear_stats, allowMissingColumns=True)

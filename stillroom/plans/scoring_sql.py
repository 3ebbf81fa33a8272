"""DuckDB reference queries that define the expected output of the jobs on saved students."""

from stillroom.plans import shared_sql as shared


def tree_traversal_cte(node_filter: str = "model_type = 'decision_tree'") -> str:
    """Build the ``reached`` CTE: each review's leaf in every tree matching ``node_filter``.

    The enclosing query must use ``WITH RECURSIVE``.
    """
    return f"""
{_root_nodes_cte(node_filter)},
walk AS (
    SELECT review_id, node_id, []::varchar[] AS path_terms FROM corpus, roots
    UNION ALL
    SELECT walk.review_id, if(coalesce(tfidf, 0) <= threshold, left_id, right_id),
        list_append(path_terms, saved_terms.term)
    FROM walk JOIN saved_nodes USING (node_id) JOIN saved_terms USING (feature_id)
    LEFT JOIN features USING (review_id, feature_id) WHERE NOT is_leaf),
reached AS (
    SELECT model_id, review_id, node_id AS leaf_id, mean_target AS prob_1,
        (mean_target > 0.5)::int AS student_class,
        len(path_terms)::int + 1 AS path_length, path_terms
    FROM walk JOIN saved_nodes USING (node_id) WHERE is_leaf)"""


def _root_nodes_cte(node_filter: str) -> str:
    return f"""
roots AS (
    SELECT node_id FROM saved_nodes WHERE {node_filter}
    EXCEPT SELECT unnest([left_id, right_id]) FROM saved_nodes WHERE NOT is_leaf)"""


_TREE_PATHS_CTE = f"""
{_root_nodes_cte('true')},
paths AS (
    SELECT node_id, []::varchar[] AS terms, []::double[] AS thresholds, '' AS turns FROM roots
    UNION ALL
    SELECT if(turn = 'L', left_id, right_id), list_append(terms, term),
        list_append(thresholds, threshold), turns || turn
    FROM paths JOIN saved_nodes USING (node_id) JOIN saved_terms USING (feature_id),
        (VALUES ('L'), ('R')) AS sides(turn)
    WHERE NOT is_leaf)"""

_LINEAR_SCORES_CTE = """
linear_models AS (
    SELECT model_id, task_type, coalesce(sum(coef) FILTER (feature_id IS NULL), 0) AS intercept
    FROM saved_weights GROUP BY ALL),
products AS (
    SELECT model_id, review_id, sum(coef * tfidf) AS product
    FROM features JOIN saved_weights USING (feature_id) GROUP BY ALL),
linear AS (
    SELECT model_id, review_id, intercept + coalesce(product, 0) AS raw_score,
        if(task_type = 'classification',
            1 / (1 + exp(-raw_score)), least(1, greatest(0, raw_score)))
            AS prob_1,
        (prob_1 > 0.5)::int AS student_class
    FROM (SELECT linear_models.*, review_id FROM linear_models, corpus)
    LEFT JOIN products USING (model_id, review_id))"""

TREE_SCORES = f"WITH RECURSIVE {shared.SAVED_FEATURES_CTE}, {tree_traversal_cte()} SELECT * FROM reached"

FOREST_SCORES = f"""
WITH RECURSIVE {shared.SAVED_FEATURES_CTE}, {tree_traversal_cte("model_type = 'random_forest'")}
SELECT model_id, review_id, avg(reached.prob_1) AS prob_1,
    (avg(reached.prob_1) > 0.5)::int AS student_class, sum(reached.student_class)::int AS votes_1
FROM reached GROUP BY model_id, review_id"""

LINEAR_SCORES = (
    f"WITH {shared.SAVED_FEATURES_CTE}, {_LINEAR_SCORES_CTE} SELECT * FROM linear"
)

LINEAR_EXPLANATIONS = f"""
WITH {shared.SAVED_FEATURES_CTE}
SELECT model_id, review_id,
    row_number() OVER (
        PARTITION BY model_id, review_id ORDER BY round(abs(coef * tfidf), 12) DESC, term
    )::int AS place,
    term, coef * tfidf AS contribution
FROM features JOIN saved_weights USING (feature_id) WHERE coef != 0 QUALIFY place <= 5"""

TREE_RULES = f"""
WITH RECURSIVE {_TREE_PATHS_CTE}
SELECT model_id, node_id AS leaf_id, len(terms)::int AS depth, terms, thresholds, turns, n_samples,
    weight * (1 - mean_target) AS weight_0, weight * mean_target AS weight_1,
    (mean_target > 0.5)::int AS student_class
FROM paths JOIN saved_nodes USING (node_id) WHERE is_leaf AND model_type = 'decision_tree'"""

FEATURE_IMPORTANCES = """
WITH gains AS (
    SELECT s.model_id, s.tree_no, s.feature_id,
        greatest(0, s.weight * s.impurity - l.weight * l.impurity - r.weight * r.impurity) AS gain
    FROM saved_nodes s
    JOIN saved_nodes l ON l.node_id = s.left_id JOIN saved_nodes r ON r.node_id = s.right_id
    WHERE NOT s.is_leaf),
trees AS (
    SELECT model_id, tree_no, sum(gain) AS total, count(*) OVER (PARTITION BY model_id) AS n_trees
    FROM gains GROUP BY model_id, tree_no HAVING total > 0),
importances AS (
    SELECT model_id, feature_id, sum(gain / total / n_trees) AS importance
    FROM gains JOIN trees USING (model_id, tree_no) GROUP BY ALL
    UNION ALL SELECT model_id, feature_id, abs(coef) FROM saved_weights)
SELECT model_id, term, importance,
    row_number() OVER (PARTITION BY model_id ORDER BY round(importance, 12) DESC, term)::int
        AS place
FROM importances JOIN saved_terms USING (feature_id) WHERE importance > 0"""

MODEL_SHAPES = f"""
WITH RECURSIVE {_TREE_PATHS_CTE}
SELECT model_id, model_type, task_type, count(DISTINCT tree_no) AS n_trees, count(*) AS n_nodes,
    count(*) FILTER (is_leaf) AS n_leaves, max(len(terms))::int AS max_depth,
    count(DISTINCT feature_id) FILTER (NOT is_leaf) AS n_features
FROM paths JOIN saved_nodes USING (node_id) GROUP BY ALL
UNION ALL
SELECT model_id, if(task_type = 'classification', 'logistic_regression', 'ridge_regression'),
    task_type, NULL, NULL, NULL, NULL, count(feature_id) FILTER (coef != 0)
FROM saved_weights GROUP BY model_id, task_type"""

PATH_LENGTH_HISTOGRAM = f"""
WITH RECURSIVE {shared.SAVED_FEATURES_CTE}, {tree_traversal_cte()},
lengths AS (SELECT model_id, path_length FROM reached SEMI JOIN test USING (review_id)),
summary AS (
    SELECT model_id, min(path_length) AS min_length, max(path_length) AS max_length,
        avg(path_length) AS mean_length, median(path_length::double) AS median_length,
        (min_length - if(min_length = max_length, 0.5, 0))::double AS low,
        greatest(max_length - min_length, 1) AS width
    FROM lengths GROUP BY model_id),
counts AS (
    SELECT model_id, least(29, (30 * (path_length - low))::bigint // width) AS bin_no, count(*) AS n
    FROM lengths JOIN summary USING (model_id) GROUP BY ALL)
SELECT model_id, bin_no::int AS bin_no, low + bin_no * width / 30 AS bin_start,
    low + (bin_no + 1) * width / 30 AS bin_end, coalesce(n, 0) AS n_reviews,
    min_length, max_length, mean_length, median_length
FROM (SELECT * FROM summary, range(30) AS bins(bin_no)) LEFT JOIN counts USING (model_id, bin_no)"""

LEAF_FIDELITY = f"""
WITH RECURSIVE {shared.SAVED_FEATURES_CTE}, {tree_traversal_cte()}, {shared.teacher()}
SELECT saved_nodes.model_id, node_id AS leaf_id, mean_target AS prob_1, count(t) AS n,
    avg(t) AS teacher_prob_1, avg((teacher_class = student_class)::int) AS agreement
FROM saved_nodes LEFT JOIN (reached JOIN teacher USING (review_id)) ON reached.leaf_id = node_id
WHERE is_leaf AND model_type = 'decision_tree'
GROUP BY saved_nodes.model_id, node_id, mean_target"""

LEADERBOARD = f"""
WITH RECURSIVE {shared.SAVED_FEATURES_CTE}, {tree_traversal_cte('true')}, {_LINEAR_SCORES_CTE}, {shared.teacher()},
classes AS (
    SELECT model_id, review_id, (avg(prob_1) > 0.5)::int AS class FROM reached GROUP BY ALL
    UNION ALL SELECT model_id, review_id, student_class FROM linear),
figures AS (
    SELECT model_id, count(*) AS n, avg((class = label)::int) AS accuracy,
        avg((teacher_class = label)::int) AS teacher_accuracy,
        teacher_accuracy - accuracy AS accuracy_gap, avg((class = teacher_class)::int) AS agreement
    FROM classes JOIN test USING (review_id) JOIN teacher USING (review_id) GROUP BY model_id)
SELECT *, row_number() OVER (ORDER BY accuracy DESC, agreement DESC, model_id)::int AS place
FROM figures"""

EVALUATION_REPORT = f"""
WITH RECURSIVE {shared.SAVED_FEATURES_CTE}, {tree_traversal_cte()}, {shared.teacher()},
sides AS (
    SELECT model_id, side, label, if(side = 'teacher', z1 - z0, prob_1) AS score,
        teacher_class = reached.student_class AS agrees,
        if(side = 'teacher', teacher_class, reached.student_class) AS student_class
    FROM reached JOIN test USING (review_id) JOIN teacher USING (review_id),
        (VALUES ('teacher'), ('student')) AS both_sides(side))
SELECT model_id, side, {shared.CONFUSION_METRICS}, {shared.RANK_SUM_AUC} AS roc_auc,
    avg(agrees::int) AS test_agreement
FROM (SELECT *, {shared.mid_rank('model_id, side', 'score')} FROM sides) GROUP BY model_id, side"""

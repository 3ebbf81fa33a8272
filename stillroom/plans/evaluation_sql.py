"""DuckDB reference queries for the jobs that evaluate logged student scores."""

from stillroom.plans import shared_sql as shared

_TEST_SCORES_CTE = f"""{shared.CORPUS_CTE}, {shared.scores()},
tested AS (SELECT model_id, label, p, student_class FROM scores JOIN test USING (review_id))"""

_PAIRS_CTE = f"""{shared.scores()}, {shared.teacher()},
pairs AS (SELECT * FROM scores JOIN teacher USING (review_id))"""

BINARY_METRICS = f"""
WITH {_TEST_SCORES_CTE}
SELECT model_id, {shared.CONFUSION_METRICS},
    (f1 + coalesce(2 * true_negatives / nullif(n + true_negatives - true_positives, 0), 0)) / 2
        AS macro_f1
FROM tested GROUP BY model_id"""

ROC_AUC = f"""
WITH {_TEST_SCORES_CTE}
SELECT model_id, sum(label)::bigint AS n_positive, sum(1 - label)::bigint AS n_negative,
    {shared.RANK_SUM_AUC} AS roc_auc
FROM (SELECT *, {shared.mid_rank('model_id', 'p')} FROM tested) GROUP BY model_id"""

ROC_CURVE = f"""
WITH {_TEST_SCORES_CTE}
SELECT DISTINCT model_id, dense_rank() OVER from_top AS point_no, p AS threshold,
    (sum(label) OVER from_top)::bigint AS true_positives,
    (sum(1 - label) OVER from_top)::bigint AS false_positives,
    sum(label) OVER from_top / nullif(sum(label) OVER (PARTITION BY model_id), 0) AS tpr,
    sum(1 - label) OVER from_top / nullif(sum(1 - label) OVER (PARTITION BY model_id), 0) AS fpr
FROM tested WINDOW from_top AS (PARTITION BY model_id ORDER BY p DESC)"""

CALIBRATION_BINS = f"WITH {_TEST_SCORES_CTE}, {shared.calibration_query('model_id')}"

FIDELITY_METRICS = f"""
WITH {_PAIRS_CTE}
SELECT model_id, count(*) AS n, count(*) FILTER (NOT isfinite(score)) AS n_repaired,
    avg((student_class = teacher_class)::int) AS agreement,
    avg((p - t) ** 2) AS mse, -avg(t * log_1 + (1 - t) * log_0) AS cross_entropy,
    avg((p - teacher_class) ** 2) AS hard_mse,
    -avg(if(teacher_class = 1, log_1, log_0)) AS hard_cross_entropy
FROM (
    SELECT *, ln(least(1 - 1e-10, greatest(1e-10, p))) AS log_1,
        ln(least(1 - 1e-10, greatest(1e-10, 1 - p))) AS log_0
    FROM pairs)
GROUP BY model_id"""

REGRESSION_METRICS = f"""
WITH {_PAIRS_CTE}
SELECT model_id, count(*) AS n, count(*) FILTER (score NOT BETWEEN 0 AND 1) AS n_clipped,
    sqrt(avg((p - t) ** 2)) AS rmse,
    CASE WHEN count(DISTINCT t) > 1 THEN 1 - sum((p - t) ** 2) / sum((t - mean_t) ** 2) END AS r2
FROM (
    SELECT *, avg(t) OVER (PARTITION BY model_id) AS mean_t
    FROM pairs WHERE task_type = 'regression')
GROUP BY model_id"""

FIDELITY_BY_GROUP = f"""
WITH {shared.CORPUS_CTE}, {_PAIRS_CTE},
memberships AS (
    SELECT review_id, 'genre' AS group_kind, lower(trim(genre, ' ')) AS name FROM corpus
    UNION ALL SELECT review_id, 'film', film_id::varchar FROM corpus)
SELECT model_id, group_kind, if(name != '', name, 'unknown') AS group_value, count(*) AS n,
    avg((student_class = teacher_class)::int) AS agreement,
    sum(teacher_class)::bigint AS teacher_positive, sum(student_class)::bigint AS student_positive
FROM pairs JOIN memberships USING (review_id) GROUP BY ALL"""

TOP_DISAGREEMENTS = f"""
WITH {_PAIRS_CTE}
SELECT model_id,
    row_number() OVER (PARTITION BY model_id ORDER BY round(abs(p - t), 9) DESC, review_id)::int
        AS place,
    review_id, p AS student_prob_1, t AS teacher_prob_1, abs(p - t) AS gap
FROM pairs WHERE student_class != teacher_class QUALIFY place <= 20"""

"""DuckDB reference query for the naive Bayes student, whose scores have a closed form."""

from stillroom.plans import shared_sql as shared

NAIVE_BAYES_SCORES = f"""
WITH {shared.CORPUS_CTE}, {shared.TERM_COUNTS_CTE}, {shared.vocabulary('train')},
{shared.features('vocabulary')}, {shared.teacher()}, {shared.DISTILLATION_DATASET_CTE},
dense AS NOT MATERIALIZED (
    SELECT review_id, feature_id, coalesce(tfidf, 0) AS x
    FROM (SELECT review_id, feature_id FROM labelled, vocabulary)
    LEFT JOIN features USING (review_id, feature_id)),
memberships AS (
    SELECT review_id, 1 AS side, sample_weight * target AS w FROM frame
    UNION ALL SELECT review_id, -1, sample_weight * (1 - target) FROM frame),
smoothing AS (
    SELECT 1e-9 * var_pop(x) AS amount FROM dense SEMI JOIN frame USING (review_id)
    GROUP BY feature_id),
moments AS (
    SELECT side, feature_id, sum(w * x) / sum(w) AS mean,
        sum(w * x * x) / sum(w) - mean * mean + (SELECT max(amount) FROM smoothing) AS variance
    FROM dense JOIN memberships USING (review_id) GROUP BY side, feature_id),
prior AS (SELECT ln(sum(w) FILTER (side = 1) / sum(w) FILTER (side = -1)) AS odds FROM memberships),
evidence AS (
    SELECT review_id, label, -sum(side * (ln(variance) + (x - mean) ** 2 / variance)) / 2 AS amount
    FROM test JOIN dense USING (review_id) JOIN moments USING (feature_id)
    GROUP BY review_id, label, feature_id),
scored AS (
    SELECT review_id, label, (SELECT odds FROM prior) + sum(amount) AS log_odds
    FROM evidence GROUP BY review_id, label)
SELECT *, 1 / (1 + exp(least(-log_odds, 700))) AS prob_1, (log_odds > 0)::int AS student_class
FROM scored"""

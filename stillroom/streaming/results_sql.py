"""DuckDB reference queries for each streaming job's result after all input is processed."""

from stillroom.plans import registry_sql, runs_sql, scoring_sql
from stillroom.plans import shared_sql as shared

REVIEW_SCORES = f"""
WITH RECURSIVE {shared.SAVED_FEATURES_CTE}, {scoring_sql.tree_traversal_cte()}
SELECT model_id, review_id, posted_at, leaf_id, prob_1, student_class
FROM reached JOIN corpus USING (review_id)"""

REFRESHED_IDF = f"""
WITH {shared.CORPUS_CTE}, {shared.TERM_COUNTS_CTE},
counted AS (
    SELECT feature_id, term, (SELECT count(*) FROM train) AS n_reviews,
        count(review_id) AS doc_count, idf AS saved_idf
    FROM saved_terms LEFT JOIN (SELECT * FROM term_counts SEMI JOIN train USING (review_id))
        USING (term)
    GROUP BY feature_id, term, idf)
SELECT *, ln((1 + n_reviews) / (1 + doc_count)) + 1 AS new_idf FROM counted"""

CURRENT_SOFT_TARGETS = f"""
WITH {shared.teacher()}
SELECT review_id, checkpoint_name, scored_at,
    t IS NOT NULL AS usable, t AS soft_prob_1, teacher_class
FROM latest_logits LEFT JOIN teacher USING (review_id, checkpoint_name)"""

STOP_DECISIONS = (
    f"SELECT * EXCLUDE (n_after) FROM ({runs_sql.EARLY_STOPPING_DECISIONS})"
)

RUNNING_ACCURACY = f"""
WITH {shared.CORPUS_CTE}, {shared.scores()}
SELECT model_id, split, count(*) AS n, count(*) FILTER (student_class = label) AS n_correct,
    n_correct / n AS accuracy,
    avg(-ln(least(1 - 1e-10, greatest(1e-10, if(label = 1, p, 1 - p))))) AS log_loss
FROM scores JOIN labelled USING (review_id) GROUP BY model_id, split"""

DAILY_FIDELITY = f"""
WITH {shared.scores('model_id, review_id, scored_at')}, {shared.teacher('review_id, scored_at')}
SELECT model_id, make_timestamp(epoch_us(scored_at))::date AS score_day, count(*) AS n_pairs,
    avg((student_class = teacher_class)::int) AS agreement, avg((p - t) ** 2) AS mse
FROM scores JOIN teacher USING (review_id)
WHERE abs(epoch_us(scored_at) - epoch_us(taught_at)) <= 72 * 3600000000 GROUP BY ALL"""

BEST_MODELS = f"""
WITH {registry_sql.BEST_MODELS_CTE}
SELECT task_type, slot, model_id, event_id, primary_value FROM winners"""

"""DuckDB reference queries for the jobs that join reviews to teacher outputs."""

from stillroom.plans import shared_sql as shared

ALIGNMENT = f"""
WITH {shared.CORPUS_CTE}, {shared.teacher()},
passes AS (SELECT review_id, count(DISTINCT scored_at) AS n FROM teacher_logits GROUP BY review_id)
SELECT review_id,
    CASE WHEN corpus.review_id IS NULL THEN 'logits_only'
        WHEN checkpoint_name IS NULL THEN 'review_only'
        WHEN len(logits) = 2 THEN 'paired' ELSE 'unusable' END AS status,
    split, coalesce(n, 0) AS n_passes, checkpoint_name
FROM corpus
FULL JOIN (SELECT * FROM latest_logits JOIN passes USING (review_id)) USING (review_id)"""

TRAINING_FRAME = f"WITH {shared.CORPUS_CTE}, {shared.teacher()}, {shared.DISTILLATION_DATASET_CTE} SELECT * FROM frame"

WEIGHTED_LABELS = f"""
SELECT review_id, label, sample_weight * if(label = 1, target, 1 - target) AS weight
FROM ({TRAINING_FRAME}), (VALUES (0), (1)) AS classes(label) WHERE weight > 0"""

"""DuckDB reference queries for the jobs that analyse teacher outputs."""

from stillroom.plans.shared_sql import (
    CORPUS_CTE,
    calibration_query,
    repaired,
    positive_class_prob,
    teacher,
)

SOFT_TARGETS = f"""
WITH {teacher()},
entries AS (
    SELECT review_id, class_no, {repaired('entry')} AS logit
    FROM (
        SELECT review_id, unnest(logits) AS entry,
            generate_subscripts(logits, 1)::int - 1 AS class_no
        FROM latest_logits)),
shifted AS (SELECT *, logit - max(logit) OVER (PARTITION BY review_id) AS z FROM entries)
SELECT review_id, class_no, logit,
    exp(z) / sum(exp(z)) OVER (PARTITION BY review_id) AS prob_t1,
    exp(z / 4) / sum(exp(z / 4)) OVER (PARTITION BY review_id) AS prob_t4,
    min(class_no) FILTER (z = 0) OVER (PARTITION BY review_id) AS teacher_class
FROM shifted"""

LOGITS_AUDIT = """
WITH outputs AS (
    SELECT *, scored_at < max(scored_at) OVER (PARTITION BY review_id) AS is_superseded,
        len(list_filter(logits, lambda x: x IS NULL OR isnan(x))) AS n_nan,
        len(list_filter(logits, lambda x: isinf(x))) AS n_infinite
    FROM (SELECT *, count(*) AS copies FROM teacher_logits GROUP BY ALL))
SELECT checkpoint_name, sum(copies)::bigint AS n_rows, count(*) AS n_outputs,
    count(*) FILTER (is_superseded) AS n_superseded,
    count(*) FILTER (logits IS NULL) AS n_missing,
    count(*) FILTER (len(logits) != 2) AS n_wrong_length,
    count(*) FILTER (len(logits) = 2 AND n_nan + n_infinite > 0) AS n_repairable,
    n_outputs - n_missing - n_wrong_length - n_repairable AS n_clean,
    coalesce(sum(n_nan), 0)::bigint AS nan_entries,
    coalesce(sum(n_infinite), 0)::bigint AS infinite_entries
FROM outputs GROUP BY checkpoint_name"""

TEMPERATURE_PROFILE = f"""
WITH {teacher()},
softened AS (
    SELECT temperature, {positive_class_prob('temperature')} AS q
    FROM range(1, 11) AS steps(temperature) LEFT JOIN teacher ON true)
SELECT temperature::int AS temperature, count(q) AS n, avg(greatest(q, 1 - q)) AS mean_top_prob,
    avg(CASE WHEN q IN (0, 1) THEN 0 ELSE -q * ln(q) - (1 - q) * ln(1 - q) END) AS mean_entropy,
    count(*) FILTER (greatest(q, 1 - q) > 0.9) AS n_confident
FROM softened GROUP BY temperature"""

CHECKPOINT_METRICS = f"""
WITH {CORPUS_CTE}, {teacher('checkpoint_name, review_id')},
figures AS (
    SELECT checkpoint_name, split, count(*) AS n, avg((teacher_class = label)::int) AS accuracy,
        avg(greatest(z0, z1) + ln(1 + exp(-abs(z0 - z1))) - if(label = 1, z1, z0)) AS log_loss
    FROM teacher JOIN labelled USING (review_id) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY split ORDER BY log_loss, checkpoint_name)::int AS place
FROM figures"""

CHECKPOINT_CALIBRATION = f"""
WITH {CORPUS_CTE}, {teacher('checkpoint_name, review_id')},
tested AS (SELECT *, {positive_class_prob(1)} AS p FROM teacher JOIN test USING (review_id)),
{calibration_query('checkpoint_name')}"""

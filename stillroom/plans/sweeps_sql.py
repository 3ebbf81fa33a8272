"""DuckDB reference queries for the jobs that analyse logged sweep results."""

from stillroom.plans.shared_sql import json_object, json_string, member

_LATEST_FITS_CTE = """
fits AS (
    SELECT * FROM sweep_results
    QUALIFY row_number() OVER (PARTITION BY sweep_id, config_no ORDER BY finished_at DESC) = 1)"""

PENDING_FITS = f"""
WITH {_LATEST_FITS_CTE},
weights(class_weight) AS (VALUES (NULL), ('balanced')),
settings AS (
    SELECT if(n_estimators IS NULL, 'decision_tree', 'random_forest') AS model_type, *
    FROM (VALUES (NULL), (50), (100), (200)) a(n_estimators), (VALUES (4), (8), (12)) b(max_depth),
        (VALUES (10), (20), (30)) d(min_samples_split),
        (VALUES (5), (10), (15)) e(min_samples_leaf),
        (VALUES ('sqrt'), ('log2')) f(max_features), weights
    UNION ALL BY NAME
    SELECT 'linear' AS model_type, *
    FROM (VALUES (0.1::double), (1), (10)) a(c), (VALUES ('l1'), ('l2')) b(penalty),
        (VALUES ('liblinear'), ('saga')) d(solver), (VALUES (1000), (2000)) e(max_iter), weights),
grid AS (
    SELECT row_number() OVER (
        ORDER BY c NULLS FIRST, penalty, solver, max_iter, n_estimators NULLS FIRST, max_depth,
            min_samples_split, min_samples_leaf, max_features DESC, class_weight NULLS FIRST
    )::int - 1 AS config_no, *
    FROM settings),
owed AS (SELECT * FROM (SELECT DISTINCT sweep_id FROM fits), grid)
SELECT owed.*, CASE WHEN finished_at IS NULL THEN 'missing'
    WHEN accuracy IS NULL OR isnan(accuracy) THEN 'failed' ELSE 'done' END AS fit_state
FROM owed LEFT JOIN fits USING (sweep_id, config_no)"""

BEST_CONFIGS = f"""
WITH {_LATEST_FITS_CTE},
figures AS (
    SELECT sweep_id, config_no, config, unnest(['accuracy', 'f1', 'agreement']) AS criterion,
        unnest([accuracy, f1, agreement]) AS figure
    FROM fits)
SELECT sweep_id, criterion, count(*) OVER (PARTITION BY sweep_id, criterion) AS n_candidates,
    figure AS best_value, count(*) OVER (PARTITION BY sweep_id, criterion, figure) AS n_tied,
    config_no, config
FROM figures WHERE NOT isnan(figure)
QUALIFY row_number() OVER (PARTITION BY sweep_id, criterion ORDER BY figure DESC, config_no) = 1"""

PARAMETER_EFFECTS = f"""
WITH {_LATEST_FITS_CTE},
parsed AS (
    SELECT *, {json_string(member('document', 'model.type'))} AS model_type,
        {member('document', 'model.params')} AS params
    FROM (SELECT *, {json_object('config')} AS document FROM fits WHERE isfinite(accuracy)))
SELECT model_type, param.key AS param_name,
    coalesce(json_extract_string(param.value, '$'), 'null') AS setting, count(*) AS n_fits,
    avg(accuracy) AS mean_accuracy, max(accuracy) AS max_accuracy,
    avg(agreement) FILTER (isfinite(agreement)) AS mean_agreement,
    avg(training_time) FILTER (isfinite(training_time)) AS mean_training_time
FROM parsed, json_each(params) AS param
WHERE model_type IS NOT NULL AND json_type(params) = 'OBJECT'
    AND param.type NOT IN ('OBJECT', 'ARRAY')
GROUP BY ALL"""

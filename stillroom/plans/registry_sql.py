"""DuckDB reference queries that define the expected output of the registry jobs."""

from stillroom.plans.evaluation_sql import BINARY_METRICS
from stillroom.plans.runs_sql import RUN_FILES_CTE
from stillroom.plans.shared_sql import finite_number, json_object, json_string, member

_METRICS = ", ".join(
    f"{finite_number(member('document', name))} AS {name}"
    for name in ("accuracy", "macro_f1", "fidelity", "r2", "rmse")
)
_LIVE_ENTRIES_CTE = f"""
events AS (
    SELECT *, {_METRICS}
    FROM (SELECT DISTINCT *, {json_object('metrics')} AS document FROM registry_log)),
rated AS (
    SELECT *, if(task_type = 'classification', accuracy, r2) AS primary_value,
        if(task_type = 'classification', macro_f1, rmse) AS secondary_value,
        [coalesce(primary_value, '-inf'::double),
            if(task_type = 'classification', coalesce(macro_f1, 0), -coalesce(rmse, 'inf'::double))
        ] AS merit,
        model_type IS NOT NULL AND task_type IN ('classification', 'regression') AS competes
    FROM events),
live AS (
    SELECT * FROM rated
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY created_at DESC, event_id DESC) = 1
        AND event_kind = 'register'),
live_metrics AS (
    SELECT model_id, entry.key AS metric, {finite_number('entry.value')} AS metric_value
    FROM live, json_each(document) AS entry WHERE metric_value IS NOT NULL)"""


def _winners(candidates_table: str) -> str:
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY task_type, slot) AS n_candidates FROM {candidates_table}
    QUALIFY row_number() OVER (
        PARTITION BY task_type, slot ORDER BY merit DESC, created_at, event_id) = 1)"""


BEST_MODELS_CTE = f"""{_LIVE_ENTRIES_CTE},
candidates AS (
    SELECT *, unnest([model_type, 'best_overall']) AS slot FROM live
    WHERE competes AND model_type != 'best_overall'),
winners AS {_winners('candidates')}"""

LIVE_ENTRIES = f"""
WITH {_LIVE_ENTRIES_CTE}
SELECT model_id, event_id, model_type, task_type, description, model_path, vectorizer_path,
    config_path, created_at,
    (SELECT count(*) FROM events WHERE model_id = live.model_id AND event_kind = 'register')
        AS n_registrations,
    accuracy, fidelity
FROM live"""

REGISTERED_RUNS = f"""
WITH {RUN_FILES_CTE},
configs AS (
    SELECT run_id, document FROM files WHERE file_path = 'config.json' AND document IS NOT NULL),
students AS (SELECT run_id, modified_at FROM files WHERE file_path = 'artifacts/student.pkl'),
figures AS (
    SELECT run_id, count({finite_number('entry.value')})::int AS n_metrics,
        max({finite_number('entry.value')}) FILTER (entry.key = 'accuracy') AS accuracy
    FROM files, json_each(document) AS entry
    WHERE file_path = 'artifacts/metrics.json' GROUP BY ALL),
complete AS (
    SELECT run_id, modified_at,
        coalesce({json_string(member('document', 'model.student.model_type'))}, 'decision_tree')
            AS model_type,
        coalesce({json_string(member('document', 'target_type'))}, 'classification') AS task_type,
        model_type || strftime(make_timestamp(epoch_us(modified_at)), '_%Y%m%d_%H%M%S') AS model_id,
        coalesce(n_metrics, 0) AS n_metrics, accuracy
    FROM runs JOIN configs USING (run_id) JOIN students USING (run_id)
    LEFT JOIN figures USING (run_id)
    WHERE 'artifacts/vectorizer.pkl' IN paths)
SELECT run_id,
    CASE WHEN run_id NOT IN (SELECT run_id FROM configs) THEN 'no_config'
        WHEN model_id IS NULL THEN 'no_artifacts'
        WHEN row_number() OVER (PARTITION BY model_id ORDER BY modified_at DESC, run_id DESC) = 1
            THEN 'registered'
        ELSE 'replaced' END AS status,
    model_id, model_type, task_type,
    upper(model_type[:1]) || lower(model_type[2:]) || ' model for ' || task_type AS description,
    n_metrics, accuracy
FROM runs LEFT JOIN complete USING (run_id)"""

METRICS_TABLE = f"""
WITH {_LIVE_ENTRIES_CTE},
names AS (
    SELECT metric FROM live_metrics WHERE metric NOT IN ('model_id', 'model_type', 'task_type')
    UNION VALUES ('accuracy'), ('fidelity'))
SELECT model_id, metric, model_type, task_type, metric_value
FROM (SELECT * FROM live, names) LEFT JOIN live_metrics USING (model_id, metric)"""

TYPE_COUNTS = f"""
WITH {_LIVE_ENTRIES_CTE}
SELECT task_type, model_type, count(*) AS n_models, min(created_at) AS oldest_at,
    max(created_at) AS newest_at
FROM live GROUP BY ALL"""

CLASSIFIER_LIST = f"""
WITH {_LIVE_ENTRIES_CTE}
SELECT model_id, model_type, accuracy, macro_f1, fidelity,
    row_number() OVER (ORDER BY accuracy DESC NULLS LAST, model_id) AS place
FROM live WHERE task_type = 'classification'"""

SCORED_MODEL_COMPARISON = f"""
WITH {_LIVE_ENTRIES_CTE},
ids AS (SELECT DISTINCT model_id FROM student_scores),
placed AS (
    SELECT *, row_number() OVER (ORDER BY fidelity DESC NULLS LAST, model_id) AS place
    FROM live SEMI JOIN ids USING (model_id))
SELECT model_id, place IS NOT NULL AS is_live, model_type, task_type, model_path,
    accuracy, fidelity,
    model_type || ' (' || model_id || ')' AS chart_label, place
FROM ids LEFT JOIN placed USING (model_id)"""

BEST_MODELS = f"""
WITH {BEST_MODELS_CTE}
SELECT task_type, slot, model_id, primary_value, secondary_value, n_candidates FROM winners"""

# Omits commit_no, which depends on how concurrent writers interleave.
STORED_HISTORY = f"""
WITH {BEST_MODELS_CTE}
SELECT event_id, model_id, event_kind, ((event_id % 3 + 3) % 3)::int AS writer_no,
    event_id IN (SELECT event_id FROM live) AS is_entry,
    event_id IN (SELECT event_id FROM winners) AS is_best
FROM events"""

BEST_EXPORTS = f"""
WITH {BEST_MODELS_CTE}
SELECT task_type, model_type, model_id, model_path, vectorizer_path, config_path,
    model_path IS NOT NULL AND vectorizer_path IS NOT NULL AS exported,
    task_type || '_' || model_type AS export_key,
    CASE WHEN exported THEN task_type || '/' || model_type END AS export_path
FROM winners WHERE slot != 'best_overall'"""

REPLACEMENT_MODELS = f"""
WITH {BEST_MODELS_CTE},
remaining AS (SELECT * FROM candidates ANTI JOIN winners USING (model_id)),
successors AS {_winners('remaining')}
SELECT task_type, slot, winners.model_id AS deleted_id, successors.model_id AS next_id,
    successors.primary_value AS next_value, coalesce(successors.n_candidates, 0) AS n_left
FROM winners LEFT JOIN successors USING (task_type, slot)"""

BEST_MODEL_HISTORY = f"""
WITH {_LIVE_ENTRIES_CTE},
records AS (
    SELECT * FROM rated WHERE event_kind = 'register' AND competes
    QUALIFY coalesce(merit > max(merit) OVER (
        PARTITION BY task_type, model_type ORDER BY created_at, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT task_type, model_type, (row_number() OVER in_turn)::int AS record_no, event_id, model_id,
    created_at, primary_value, lead(created_at) OVER in_turn AS beaten_at
FROM records WINDOW in_turn AS (PARTITION BY task_type, model_type ORDER BY created_at, event_id)"""

REFRESHED_METRICS = f"""
WITH {_LIVE_ENTRIES_CTE}, measured AS ({BINARY_METRICS}),
names AS (
    SELECT model_id, metric FROM live_metrics
    UNION SELECT model_id, unnest(['accuracy', 'macro_f1']) FROM measured)
SELECT model_id, live.accuracy AS old_accuracy,
    n IS NOT NULL AS refreshed, coalesce(n, 0) AS n_test,
    coalesce(measured.accuracy, live.accuracy) AS accuracy,
    coalesce(measured.macro_f1, live.macro_f1) AS macro_f1,
    (SELECT count(*) FROM names WHERE names.model_id = live.model_id)::int AS n_metrics
FROM live LEFT JOIN measured USING (model_id) WHERE task_type = 'classification'"""

STALE_FILES = """
WITH events AS (
    SELECT *, lead(event_kind) OVER model AS ended_by, lead(created_at) OVER model AS ended_at,
        lead(event_id) OVER model AS ending_id
    FROM (SELECT DISTINCT * FROM registry_log)
    WINDOW model AS (PARTITION BY model_id ORDER BY created_at, event_id)),
uses AS (
    SELECT DISTINCT * FROM (
        SELECT *, unnest([model_path, vectorizer_path, config_path]) AS file_path
        FROM events WHERE event_kind = 'register')
    WHERE file_path != '')
SELECT file_path, model_id, event_id, if(ended_by = 'delete', 'deleted', 'replaced') AS reason,
    ended_at AS unused_since, count(*) OVER file AS n_registrations
FROM uses
WINDOW file AS (PARTITION BY file_path)
QUALIFY bool_and(ended_by IS NOT NULL) OVER file
    AND row_number() OVER (PARTITION BY file_path ORDER BY ended_at DESC, ending_id DESC) = 1"""

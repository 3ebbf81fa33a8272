"""DuckDB reference queries that define the expected output of the run file and scalar log jobs."""

from stillroom.plans.shared_sql import finite_number, json_number, json_object, member

RUN_FILES_CTE = f"""
files AS (
    SELECT *, {json_object('file_text')} AS document FROM run_files
    QUALIFY row_number() OVER (PARTITION BY run_id, file_path ORDER BY modified_at DESC) = 1),
runs AS (SELECT run_id, list(file_path) AS paths FROM files GROUP BY run_id)"""

RUN_AUDIT = f"""
WITH {RUN_FILES_CTE},
teachers AS (SELECT * EXCLUDE (document) FROM files WHERE file_path = 'checkpoints/teacher.ckpt'),
reports AS (SELECT run_id, document FROM files WHERE file_path = 'evaluation_report.json')
SELECT run_id,
    CASE WHEN 'checkpoints/teacher.ckpt' NOT IN paths THEN 'no_teacher'
        WHEN size_bytes IS NULL OR size_bytes < 1000000 THEN 'teacher_too_small'
        WHEN 'artifacts/student.pkl' NOT IN paths THEN 'no_student'
        WHEN 'evaluation_report.json' NOT IN paths THEN 'no_report' ELSE 'complete' END AS status,
    size_bytes AS teacher_bytes,
    {finite_number(member('document', 'teacher.metrics.accuracy'))} AS teacher_accuracy,
    {finite_number(member('document', 'student.metrics.accuracy'))} AS student_accuracy,
    {finite_number(member('document', 'fidelity.test_agreement'))} AS test_agreement,
    run_id IN (SELECT run_id FROM teachers ORDER BY modified_at DESC, run_id DESC LIMIT 1)
        AS is_latest_teacher
FROM runs LEFT JOIN teachers USING (run_id) LEFT JOIN reports USING (run_id)"""

SCALAR_METRICS = f"""
WITH {RUN_FILES_CTE},
chosen AS (
    SELECT *, list_position(
        ['evaluation_report.json', 'eval_results.json', 'metrics.json', 'results.json'], file_path
    ) AS preference
    FROM files WHERE preference > 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY preference) = 1),
members AS (
    SELECT run_id, entry.key AS metric, file_path,
        if(entry.type = 'OBJECT', {member('entry.value', 'value')}, entry.value) AS scalar
    FROM chosen, json_each(document) AS entry)
SELECT run_id, metric, file_path,
    CASE scalar::varchar WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE {json_number('scalar')} END
        AS metric_value
FROM members WHERE NOT isnan(metric_value)"""

FLATTENED_REPORTS = f"""
WITH RECURSIVE {RUN_FILES_CTE},
nodes AS (
    SELECT run_id, 'eval' AS tag, document AS node, modified_at
    FROM files WHERE file_path = 'evaluation_report.json'
    UNION ALL
    SELECT run_id, tag || '/' || entry.key, entry.value, modified_at
    FROM nodes, json_each(node) AS entry WHERE json_type(node) = 'OBJECT')
SELECT run_id, tag, max({finite_number('node')}) AS scalar_value, modified_at AS logged_at
FROM nodes GROUP BY ALL HAVING scalar_value IS NOT NULL"""

EARLY_STOPPING_DECISIONS = """
WITH RECURSIVE losses AS (
    SELECT run_id, epoch_no, scalar_value AS loss FROM scalar_logs
    WHERE tag = 'val/loss' AND scalar_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, epoch_no ORDER BY logged_at DESC, step_no DESC) = 1),
epochs AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch_no) AS place,
        count(*) OVER (PARTITION BY run_id) AS n_epochs
    FROM losses),
walk AS (
    SELECT DISTINCT run_id, 0::bigint AS place, NULL::int AS best_epoch, NULL::double AS best_loss,
        false AS has_missed, NULL::varchar AS reason
    FROM epochs
    UNION ALL
    SELECT run_id, place, if(improves, epoch_no, best_epoch), if(improves, loss, best_loss),
        NOT improves,
        CASE WHEN NOT isfinite(loss) THEN 'non_finite'
            WHEN has_missed AND NOT improves THEN 'patience'
            WHEN place = 10 THEN 'max_epochs' WHEN place = n_epochs THEN 'unfinished' END
    FROM (
        SELECT epochs.*, best_epoch, best_loss, has_missed,
            isfinite(loss) AND coalesce(loss < best_loss, true) AS improves
        FROM walk JOIN epochs ON epochs.run_id = walk.run_id AND epochs.place = walk.place + 1
        WHERE reason IS NULL))
SELECT run_id, epoch_no AS stop_epoch, reason, best_epoch, best_loss,
    (n_epochs - place)::int AS n_after
FROM walk JOIN epochs USING (run_id, place) WHERE reason IS NOT NULL"""

EPOCH_CURVES = """
WITH points AS (
    SELECT *, isfinite(scalar_value) AS is_finite FROM scalar_logs
    WHERE scalar_value IS NOT NULL AND tag IN ('train/loss', 'train/acc', 'val/loss', 'val/acc')
    QUALIFY row_number() OVER (PARTITION BY run_id, tag, step_no ORDER BY logged_at DESC) = 1),
epochs AS (
    SELECT run_id, epoch_no, count(*) AS n_points, count(*) FILTER (NOT is_finite) AS n_non_finite,
        avg(scalar_value) FILTER (is_finite AND tag = 'train/loss') AS train_loss,
        avg(scalar_value) FILTER (is_finite AND tag = 'train/acc') AS train_accuracy,
        arg_max(scalar_value, step_no) FILTER (is_finite AND tag = 'val/loss') AS val_loss,
        arg_max(scalar_value, step_no) FILTER (is_finite AND tag = 'val/acc') AS val_accuracy
    FROM points GROUP BY ALL)
SELECT *, min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch_no) AS best_val_loss FROM epochs"""

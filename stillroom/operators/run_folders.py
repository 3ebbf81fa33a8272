"""Derive audits, metrics and student registry entries from the run folder listing.

The listing has one row per file version. Only the latest version of each file is used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stillroom.functions.json_values import (
    as_finite_number,
    as_object,
    as_scalar,
    as_string,
    at,
    extract_finite_numbers,
    parse_json,
)
from stillroom.functions.sql import to_columns, literal, literal_list
from stillroom.functions.utc import utc_stamp
from stillroom.operators.ordering import latest
from stillroom.sources.files import checkpoint_df

# File paths relative to the run folder.
TEACHER_FILE = "checkpoints/teacher.ckpt"
STUDENT_FILE = "artifacts/student.pkl"
VECTORIZER_FILE = "artifacts/vectorizer.pkl"
METRICS_FILE = "artifacts/metrics.json"
CONFIG_FILE = "config.json"
REPORT_FILE = "evaluation_report.json"
# Evaluation file names, in order of preference.
EVALUATION_FILES = (REPORT_FILE, "eval_results.json", "metrics.json", "results.json")

# Teacher checkpoints below this size are treated as truncated writes.
MIN_TEACHER_BYTES = 1_000_000
# Options that describe the machine a run was made on rather than its model.
LOCAL_OPTIONS = ("data", "paths", "output_dir")

_LEVELS_PER_PASS = 4


def _pivot_file_attributes(
    run_files: DataFrame, attributes: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Pivot to one row per run, taking each attribute from its file's latest version, or null."""
    text_paths = [path for path, column in attributes.values() if column == "file_text"]
    pruned = run_files.selectExpr(
        "* EXCEPT (file_text)",
        f"if(file_path IN ({literal_list(text_paths)}), file_text, NULL) AS file_text",
    )
    latest_exprs = (
        f"max_by({column}, modified_at) FILTER (WHERE file_path = {literal(path)}) AS {name}"
        for name, (path, column) in attributes.items()
    )
    return pruned.groupBy("run_id").agg(*to_columns(*latest_exprs))


def audit_runs(run_files: DataFrame) -> DataFrame:
    """Report each run's first failed check, its key metrics and whether it has the latest teacher."""
    runs = _pivot_file_attributes(
        run_files,
        {
            "teacher_at": (TEACHER_FILE, "modified_at"),
            "teacher_bytes": (TEACHER_FILE, "size_bytes"),
            "student_at": (STUDENT_FILE, "modified_at"),
            "report_at": (REPORT_FILE, "modified_at"),
            "report_text": (REPORT_FILE, "file_text"),
        },
    )
    teacher_files = run_files.filter(f"file_path = {literal(TEACHER_FILE)}")
    latest_run_id = teacher_files.selectExpr(
        "max_by(run_id, struct(modified_at, run_id))"
    ).scalar()
    status = f"""CASE WHEN teacher_at IS NULL THEN 'no_teacher'
        WHEN coalesce(teacher_bytes, 0) < {MIN_TEACHER_BYTES} THEN 'teacher_too_small'
        WHEN student_at IS NULL THEN 'no_student'
        WHEN report_at IS NULL THEN 'no_report' ELSE 'complete' END"""
    audited = runs.selectExpr("*", f"{parse_json('report_text')} AS report").selectExpr(
        "run_id",
        f"{status} AS status",
        "teacher_bytes",
        f"{as_finite_number(at('report', 'teacher.metrics.accuracy'))} AS teacher_accuracy",
        f"{as_finite_number(at('report', 'student.metrics.accuracy'))} AS student_accuracy",
        f"{as_finite_number(at('report', 'fidelity.test_agreement'))} AS test_agreement",
    )
    return audited.withColumn(
        "is_latest_teacher", audited["run_id"].eqNullSafe(latest_run_id)
    )


def scalar_metrics(
    run_files: DataFrame, file_names: Sequence[str] = EVALUATION_FILES
) -> DataFrame:
    """Extract top-level scalars, bare or under ``value``, from each run's first available file."""
    candidates = run_files.filter(f"file_path IN ({literal_list(file_names)})")
    priority_order = [
        f"-array_position(array({literal_list(file_names)}), file_path)",
        "modified_at",
    ]
    value_expr = f"coalesce({as_scalar('member')}, {as_scalar(at('member', 'value'))})"
    return (
        latest(candidates, ["run_id"], priority_order)
        .selectExpr(
            "*", f"explode({as_object(parse_json('file_text'))}) AS (metric, member)"
        )
        .selectExpr("run_id", "metric", "file_path", f"{value_expr} AS metric_value")
        .filter("metric_value IS NOT NULL")
    )


def _explode_json_objects(nodes: DataFrame) -> DataFrame:
    """Explode each JSON object into one row per member, appending the member's key to ``tag``."""
    members = f"explode_outer({as_object('node')}) AS (name, member)"
    return nodes.selectExpr("*", members).selectExpr(
        "run_id",
        "logged_at",
        "concat_ws('/', tag, name) AS tag",
        "member AS node",
        f"coalesce(scalar_value, {as_finite_number('member')}) AS scalar_value",
    )


def flatten_reports(run_files: DataFrame, prefix: str = "eval") -> DataFrame:
    """Extract finite numbers at any depth from each run's report, tagged with their key paths."""
    reports = latest(
        run_files.filter(f"file_path = {literal(REPORT_FILE)}"),
        ["run_id"],
        "modified_at",
    )
    pending = reports.selectExpr(
        "run_id",
        "modified_at AS logged_at",
        f"{literal(prefix)} AS tag",
        f"{parse_json('file_text')} AS node",
        "double(NULL) AS scalar_value",
    )
    scalars = pending.limit(0)
    while True:
        for _ in range(_LEVELS_PER_PASS):
            pending = _explode_json_objects(pending)
        exploded = checkpoint_df(pending)
        scalars = scalars.unionByName(exploded.filter("scalar_value IS NOT NULL"))
        pending = exploded.filter(f"{as_object('node')} IS NOT NULL")
        if pending.count() == 0:
            break
    agg_exprs = to_columns(
        "max(scalar_value) AS scalar_value", "max(logged_at) AS logged_at"
    )
    return scalars.groupBy("run_id", "tag").agg(*agg_exprs)


def build_registry_entries(run_files: DataFrame, runs_dir: str) -> DataFrame:
    """Return a ``status`` for each run, plus a registry entry if its files are complete.

    When runs share a model id (same model type and completion second), the latest is 'registered'
    and the others are 'replaced'. Artifact paths are rooted at ``runs_dir``.
    """
    runs = _pivot_file_attributes(
        run_files,
        {
            "config_text": (CONFIG_FILE, "file_text"),
            "metrics_text": (METRICS_FILE, "file_text"),
            "created_at": (STUDENT_FILE, "modified_at"),
            "vectorizer_at": (VECTORIZER_FILE, "modified_at"),
        },
    )
    model_type = as_string(at("options", "model.student.model_type"))
    portable_options = f"""map_filter({as_object('options')},
        (name, setting) -> name NOT IN ({literal_list(LOCAL_OPTIONS)}))"""
    parsed = checkpoint_df(
        runs.selectExpr("*", f"{parse_json('config_text')} AS options").selectExpr(
            "run_id",
            "created_at",
            "created_at IS NOT NULL AND vectorizer_at IS NOT NULL AS has_artifacts",
            f"coalesce({model_type}, 'decision_tree') AS model_type",
            f"coalesce({as_string(at('options', 'target_type'))}, 'classification') AS task_type",
            f"to_json({portable_options}) AS config",
            f"{extract_finite_numbers('metrics_text')} AS metrics",
        )
    )

    def run_path_expr(path: str) -> str:
        return f"concat_ws('/', {literal(runs_dir)}, string(run_id), {literal(path)})"

    complete = parsed.filter("config IS NOT NULL AND has_artifacts").selectExpr(
        "* EXCEPT (has_artifacts)",
        f"concat(model_type, '_', {utc_stamp('created_at')}) AS model_id",
        """concat(upper(left(model_type, 1)), lower(substr(model_type, 2)), ' model for ',
            task_type) AS description""",
        f"{run_path_expr(STUDENT_FILE)} AS model_path",
        f"{run_path_expr(VECTORIZER_FILE)} AS vectorizer_path",
        f"{run_path_expr(CONFIG_FILE)} AS config_path",
    )
    latest_runs = complete.groupBy("model_id").agg(
        *to_columns("max_by(run_id, struct(created_at, run_id)) AS run_id")
    )
    # Join on run_id, which is unique, whereas any number of runs may share a model_id.
    registered = latest_runs.selectExpr("run_id", "'registered' AS status")
    accepted = complete.join(registered, "run_id", "left").fillna(
        {"status": "replaced"}
    )
    rejected = parsed.filter("config IS NULL OR NOT has_artifacts").selectExpr(
        "run_id", "if(config IS NULL, 'no_config', 'no_artifacts') AS status"
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)

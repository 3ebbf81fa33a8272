"""Model registry backed by an append-only event log. Entries and rankings are computed on read.

Concurrent writers are supported. Each change is a single commit; if it conflicts with another
writer's commit on the same events, it is recomputed from the updated history and retried.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stillroom.functions.sql import literal, literal_list
from stillroom.models.catalog import require_saved_model
from stillroom.operators.ordering import latest, with_next_value
from stillroom.operators.run_folders import LOCAL_OPTIONS
from stillroom.registry.entries import (
    EVENT_ORDER,
    parse_events,
    to_model_id_df,
    get_live_entries,
)
from stillroom.registry.metrics_file import write_metrics_file
from stillroom.registry.ranking import MAX_SLOTS, get_best_per_slot, write_index
from stillroom.sources import files
from stillroom.sources.commits import CommitLog
from stillroom.sources.stored import new_version
from stillroom.sources.tables import collect_bounded

_TEXT_FIELDS = (
    "model_type",
    "task_type",
    "description",
    "model_path",
    "vectorizer_path",
    "config_path",
    "config",
)
_EVENT_COLUMNS = {
    "event_id": "bigint",
    "revision": "int",
    "event_kind": "string",
    "model_id": "string",
    **dict.fromkeys(_TEXT_FIELDS, "string"),
    "metrics": "map<string, double>",
    "created_at": "timestamp",
}
_CONTENT_HASH_EXPR = (
    f"md5(to_json(struct({', '.join(_TEXT_FIELDS)}, sort_array(map_entries(metrics)))))"
)
# Events that do not come from a log get a deterministic hash as their id, so duplicates share an id.
_GENERATED_EVENT_ID_EXPR = "xxhash64(event_kind, model_id, created_at) AS event_id"

_HistoryTransform = Callable[[DataFrame], DataFrame]


class Registry:
    """A model registry stored in a directory, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, str(path)
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _EVENT_COLUMNS.items()
        )
        self._events = CommitLog(spark, f"{path}/events", schema, key="event_id")
        self._index_path = f"{path}/best_models.json"
        self._winners: DataFrame | None = None
        self._ranked_head = 0

    def history(self) -> DataFrame:
        """Return all stored events, each with the ``commit_no`` that added it."""
        return self._events.read()

    def entries(self) -> DataFrame:
        """Return a snapshot of the live models; later changes do not affect the result."""
        return _entries(self.history())

    def get(self, model_id: str) -> Row | None:
        """Return the entry for a live model, or None if there is no match."""
        return self.entries().filter(f"model_id = {literal(model_id)}").first()

    def publish(self) -> DataFrame:
        """Bring the metrics table and ``best_models.json`` up to date, and return the winners.

        They are written again if a commit came in meanwhile, so the last writer leaves them right.
        """
        while True:
            head = self._events.head()
            entries_df = files.checkpoint_df(self.entries())
            write_metrics_file(entries_df, f"{self.path}/model_metrics")
            best_models_df = write_index(entries_df, self._index_path)
            if self._events.head() == head:
                return best_models_df

    def apply(self, commands_df: DataFrame) -> int | None:
        """Ingest logged commands idempotently, regardless of batching or order.

        Returns the commit number, or None if no command was new.
        """
        # Ids mostly increase over time, so a range filter lets the scan skip most of a long history.
        id_bounds = commands_df.selectExpr(
            "nvl(min(event_id), 0)", "nvl(max(event_id), 0)"
        ).first()

        def select_new_events(history_df: DataFrame) -> DataFrame:
            in_range_df = history_df.filter(F.col("event_id").between(*id_bounds))
            return parse_events(commands_df).join(in_range_df, "event_id", "left_anti")

        return self._append(select_new_events)

    def follow(self, commands_df: DataFrame) -> None:
        """Apply a micro-batch of commands and update the index incrementally.

        The batch's best models are ranked against the current best. A full ranking runs only on
        the first batch, after another writer's commit, when a command references a current best
        model (which may vacate its slot), or when one of the batch's best is already superseded.
        """
        n_own_commits = int(self.apply(commands_df) is not None)
        head = self._events.head()
        is_current, self._ranked_head = head == self._ranked_head + n_own_commits, head
        candidates_df = self._contenders(commands_df) if is_current else None
        entries_df = self.entries() if candidates_df is None else candidates_df
        self._winners = write_index(entries_df, self._index_path)

    def _contenders(self, commands_df: DataFrame) -> DataFrame | None:
        if (
            self._winners is None
            or not commands_df.join(self._winners, "model_id").isEmpty()
        ):
            return None
        batch_best_df = get_best_per_slot(
            get_live_entries(parse_events(commands_df))
        ).select("model_id", "event_id")
        candidates_df = batch_best_df.union(
            self._winners.select("model_id", "event_id")
        )
        candidate_ids = collect_bounded(
            candidates_df, "slots", 2 * MAX_SLOTS
        ).to_pydict()
        predicate = (
            f"model_id IN ({literal_list(candidate_ids['model_id'])})"
            if candidate_ids["model_id"]
            else "false"
        )
        entries_df = files.checkpoint_df(_entries(self.history().filter(predicate)))
        live_event_ids = {
            row.event_id for row in entries_df.select("event_id").collect()
        }
        return entries_df if live_event_ids == set(candidate_ids["event_id"]) else None

    def unknown_deletes(self) -> DataFrame:
        """Return the delete commands whose model was not live at the time of the delete."""
        events_df = self.history().select("model_id", "event_kind", *EVENT_ORDER)
        with_previous_df = with_next_value(
            events_df, ["model_id"], list(map(F.desc, EVENT_ORDER)), "event_kind"
        )
        unmatched_df = with_previous_df.filter(
            "event_kind = 'delete' AND NOT (next <=> 'register')"
        )
        return unmatched_df.select("event_id", "model_id", "created_at")

    def upsert(self, entries_df: DataFrame) -> None:
        """Idempotently register one entry per model as of its ``created_at``."""
        self._revise(
            lambda _: entries_df.selectExpr(
                "*", "'register' AS event_kind", _GENERATED_EVENT_ID_EXPR
            )
        )

    def merge_metrics(self, metrics_df: DataFrame) -> None:
        """Upsert metrics for live models, given as one ``measured`` map per ``model_id``."""
        retained_metrics_expr = (
            "map_filter(metrics, (name, value) -> NOT map_contains_key(measured, name))"
        )
        merge_exprs = (
            f"map_concat({retained_metrics_expr}, measured) AS metrics",
            "'register' AS event_kind",
        )

        def build_updated_events(history_df: DataFrame) -> DataFrame:
            live_df = _entries(history_df).join(
                metrics_df.select("model_id", "measured"), "model_id"
            )
            return live_df.selectExpr("* EXCEPT (metrics)", *merge_exprs)

        self._revise(build_updated_events)

    def delete(self, model_ids: Sequence[str] | DataFrame) -> DataFrame:
        """Soft-delete models, keeping their files. Returns the ids that were not live."""
        ids_df = to_model_id_df(self.spark, model_ids)
        live_df = self.entries()
        tombstones_df = live_df.join(ids_df, "model_id", "left_semi").selectExpr(
            "model_id",
            "'delete' AS event_kind",
            "greatest(current_timestamp(), created_at + INTERVAL 1 MICROSECOND) AS created_at",
        )
        self._append(
            lambda _: tombstones_df.selectExpr(
                "*", _GENERATED_EVENT_ID_EXPR, "0 AS revision"
            )
        )
        return ids_df.join(live_df, "model_id", "left_anti")

    def register_run(
        self,
        run_dir: str,
        model_id: str | None = None,
        description: str | None = None,
        metrics_path: str | None = None,
    ) -> str:
        """Copy a distillation run's student model and config into the registry and register it.

        The registration is timestamped after all existing events. Metrics are merged from the
        run's ``metrics.json`` and from ``metrics_path``, which may be an evaluation report.
        """
        student_dir = require_saved_model(self.spark, f"{run_dir}/student")
        manifest = files.read_json(self.spark, f"{student_dir}/student.json")
        config = files.read_json(self.spark, f"{run_dir}/config.json")
        run_metrics_path, metrics = f"{run_dir}/metrics.json", {}
        if files.exists(self.spark, run_metrics_path):
            metrics |= _extract_finite_metrics(
                files.read_json(self.spark, run_metrics_path)
            )
        if metrics_path is not None:
            metrics |= _extract_finite_metrics(
                files.read_json(self.spark, metrics_path)
            )
        model_type = manifest["model_type"]
        task = manifest["task"]
        model_id = model_id or f"{model_type}_{datetime.now(UTC):%Y%m%d_%H%M%S}"
        with new_version(
            self.spark, f"{self.path}/models/{files.sanitize_file_name(model_id)}"
        ) as version_dir:
            files.copy(self.spark, student_dir, f"{version_dir}/student")
            files.write_json(self.spark, f"{version_dir}/config.json", config)
        entry = {
            "model_id": model_id,
            "model_type": model_type,
            "task_type": task,
            "description": description or f"{model_type.capitalize()} model for {task}",
            "model_path": f"{version_dir}/student",
            "vectorizer_path": f"{version_dir}/student",
            "config_path": f"{version_dir}/config.json",
            "config": json.dumps(
                {k: v for k, v in config.items() if k not in LOCAL_OPTIONS}
            ),
            "event_kind": "register",
        }
        metric_pairs = ", ".join(
            f"{literal(name)}, {literal(value)}" for name, value in metrics.items()
        )
        event_exprs = (
            *(f"{literal(value)} AS {name}" for name, value in entry.items()),
            f"map({metric_pairs}) AS metrics",
            "greatest(current_timestamp(), max(created_at) + INTERVAL 1 MICROSECOND) AS created_at",
            "0 AS revision",
        )
        self._append(
            lambda history_df: history_df.selectExpr(*event_exprs).selectExpr(
                "*", _GENERATED_EVENT_ID_EXPR
            )
        )
        return model_id

    def _revise(self, build_events: _HistoryTransform) -> None:
        """Append new events, and append changed events with an incremented revision."""

        def select_changed_events(history_df: DataFrame) -> DataFrame:
            revisions_df = history_df.selectExpr(
                "event_id", "revision", f"{_CONTENT_HASH_EXPR} AS stored"
            )
            return (
                build_events(history_df)
                .join(
                    latest(revisions_df, ["event_id"], "revision"), "event_id", "left"
                )
                .filter(f"NOT (stored <=> {_CONTENT_HASH_EXPR})")
                .selectExpr(
                    "* EXCEPT (revision)", "coalesce(revision + 1, 0) AS revision"
                )
            )

        self._append(select_changed_events)

    def _append(self, build_events: _HistoryTransform) -> int | None:
        def build_conformed_events(history_df: DataFrame) -> DataFrame:
            events_df = build_events(history_df)
            input_columns = events_df.columns
            cast_exprs = (
                f"cast({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
                for name, data_type in _EVENT_COLUMNS.items()
            )
            return events_df.selectExpr(*cast_exprs).sortWithinPartitions("model_id")

        return self._events.commit(build_conformed_events)


def _entries(history_df: DataFrame) -> DataFrame:
    return get_live_entries(history_df.drop("commit_no"))


def _extract_finite_metrics(report: dict[str, Any]) -> dict[str, float]:
    if "student" in report:
        agreement = report["fidelity"].get("test_agreement")
        report = {**report["student"]["metrics"], "fidelity": agreement}
    values = {
        k: v.get("value") if isinstance(v, dict) else v for k, v in report.items()
    }
    return {
        k: float(v)
        for k, v in values.items()
        if type(v) in (int, float) and math.isfinite(v)
    }

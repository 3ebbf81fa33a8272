"""Edge-case input tables with ties, duplicates, nulls, non-finite numbers and malformed JSON.

All of this data, including the corrupted texts and documents, is synthetic.
"""

from __future__ import annotations

import json
import random
from itertools import product
from pathlib import Path

from tests.support import INF, NAN, append_table_file, at

WORDS = [
    *"good bad fine plot Good BAD the not a x 10 _id caf\xe9 cafe\u0301 \u0414\u0430".split(),
    *[
        "\U00020000\U00020001",
        "\U00020000",
        "\uff21\uff22",
        "\xbd\xbd",
        "it's",
        "<br />",
    ],
]
SEPARATORS = [" ", " ", "  ", ", ", "\n", "\t", "\xa0", "\u200b", "-"]
TERMS = [
    "good",
    "bad",
    "fine",
    "plot",
    "10",
    "caf\xe9",
    "good plot",
    "bad bad",
    "it br",
]
LOGITS = [
    *(
        [0.5, 2.0],
        [3.0, -1.0],
        [1.0, 1.0],
        [-0.25, 0.75],
        [2.5, 0.0],
        [20000.0, -20000.0],
    ),
    *([NAN, INF], [-INF, None], [0.0, 30000.0], None, [], [1.0], [0.0, INF, 10.0]),
]
SCORES = [0.0, -0.0, 0.5, 1.0, 0.1, 0.3, 0.7, 0.9, 0.9, -0.2, 1.4, NAN, INF, -INF, None]
METRICS = [
    '{"accuracy": 0.9, "macro_f1": 0.8, "fidelity": 0.7, "r2": 0.5, "rmse": 0.2}',
    '{"accuracy": 0.9, "macro_f1": 0.85, "r2": 0.5, "rmse": 0.1, "Accuracy": 1e-9}',
    '{"accuracy": 0.9, "r2": 0.5, "a.b/c": 3, "with, \\"quote\\"": 0.30000000000000004}',
    '{"accuracy": "0.99", "r2": "0.99", "macro_f1": 0.4, "converged": true, "model_id": 4}',
    '{"accuracy": NaN, "r2": -Infinity, "fidelity": Infinity, "NaN": 2, "x": "NaN \\" Infinity"}',
    '{"accuracy": {"value": 0.95}, "ece": {"value": false}, "bins": [1, 2], "r2": -3, "x": null}',
    '{"accuracy": 1.0, "r2": 1.0} trailing',
    '{"accuracy": 1.0, "r2": 1.0}}',
    '{"accuracy": 1.0, "r2"',
    *("[0.5]", "{}", "", "null", None),
]
REPORTS = [
    '{"teacher": {"metrics": {"accuracy": 0.9, "f1": NaN}},'
    ' "student": {"metrics": {"accuracy": 1}},'
    ' "fidelity": {"test_agreement": 0.8}}',
    '{"teacher": {"metrics": {"accuracy": "0.9"}}, "student": 3,'
    ' "fidelity": {"test_agreement": true}}',
    '{"a": {"b": 1, "list": [{"c": 2}]}, "a/b": 5, "empty": {}, "": {"": 6}}',
    '{"x": ' * 11 + "7" + "}" * 11,
    *METRICS[3:],
]
CONFIGS = [
    '{"model": {"student": {"model_type": "RANDOM forest"}},'
    ' "target_type": "regression", "data": 1}',
    '{"model": {"student": {"model_type": 7}}, "target_type": null, "paths": {}, "T": NaN}',
    '{"model": {"student": {"model_type": "linear"}}, "output_dir": "out"}',
    *("{}", "{}", "[]", '{"model"', None),
]
SWEEP_CONFIGS = [
    json.dumps(
        {
            "model": {
                "type": "linear",
                "params": {"C": 10.0, "w": None, "train": {"s": 1}},
            }
        }
    ),
    json.dumps(
        {"model": {"type": "linear", "params": {"C": 0.1, "w": 'a": 1, b', "l": [1]}}}
    ),
    json.dumps(
        {"model": {"type": "tree", "params": {"depth": 4, "prune": True}}}, indent=1
    ),
    json.dumps({"model": {"type": 3, "params": {"depth": 4}}}),
    json.dumps({"model": {"type": "tree", "params": [4]}}),
    *('{"model": {"type": "tree", "params": {"depth": 4}}', None),
]


def _generate_reviews(rng: random.Random) -> list[dict]:
    def generate_text() -> str | None:
        words = "".join(
            rng.choice(WORDS) + rng.choice(SEPARATORS)
            for _ in range(rng.randrange(1, 25))
        )
        return rng.choice([words] * 7 + [None, "", "the a not"])

    return [
        {
            "review_id": review_id,
            "film_id": rng.choice([1, 1, -2, None]),
            "genre": rng.choice(
                ["drama", " Drama ", "\tdrama", "", " ", "unknown", None]
            ),
            "split": rng.choice(
                ["train", "test"] * 5 + ["unsupervised", "Train", "test ", None]
            ),
            "label": rng.choice([0, 1] * 6 + [-1, 2, None]),
            "text": generate_text(),
            "posted_at": rng.choice([at(0), at(-1e-6), at(745), None]),
        }
        for review_id in range(-5, 85)
    ]


def _generate_model_outputs(rng: random.Random) -> dict[str, list[dict]]:
    hours = [0, 1, 71, 72, 72.001, 143, 144, 145, 216, 500]
    logits = [
        {
            "review_id": review_id,
            "checkpoint_name": rng.choice(["first", "second"]),
            "logits": rng.choice(LOGITS[:9] + LOGITS),
            "scored_at": at(hour),
        }
        for review_id in range(90)
        for hour in rng.sample(hours, rng.choice([0, 1, 1, 2, 5]))
    ]
    scores = [
        {
            "model_id": model_id,
            "review_id": review_id,
            "task_type": rng.choice(["classification", "regression"]),
            "score": 0.4 if model_id == "flat" else rng.choice([*SCORES, rng.random()]),
            "scored_at": at(hour),
        }
        for model_id, n_reviews in {
            "m1": 95,
            "m2": 60,
            "flat": 30,
            "M1": 3,
            "m9": 1,
        }.items()
        for review_id in range(n_reviews)
        for hour in rng.sample(hours, rng.choice([1, 1, 3]))
    ]
    return {"teacher_logits": logits, "student_scores": scores}


def _generate_scalar_logs(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run,
            "tag": tag,
            "epoch_no": epoch * (40_000 if run == 1 else 1),
            "step_no": 2 * epoch + step,
            "scalar_value": rng.choice(
                [1 / (1 + epoch)] * 3 * run + [0.5, NAN, INF, -INF, None]
            ),
            "logged_at": at(hour),
        }
        for run in range(16)
        for epoch in range(rng.choice([1, 4, 13, 13]))
        for tag, step, hour in product(
            ["val/loss", "val/acc", "train/loss", "x"], (0, 1), (0, 1)
        )
        if rng.random() < 0.5
    ]


def _generate_sweep_results(rng: random.Random) -> list[dict]:
    values = [0.5, 0.8, 0.8, NAN, INF, None]
    return [
        {
            "sweep_id": sweep,
            "config_no": config_no,
            "config": rng.choice(SWEEP_CONFIGS),
            **{
                x: rng.choice(values)
                for x in ("accuracy", "f1", "agreement", "training_time")
            },
            "finished_at": at(hour),
        }
        for sweep, configs in {
            1: [0, 1, 107, 108, 431, 479],
            2: range(40),
            3: [480, -1],
        }.items()
        for config_no in configs
        for hour in range(rng.choice([1, 2]))
    ]


def _generate_run_files(rng: random.Random) -> list[dict]:
    contents_by_path = {
        "checkpoints/teacher.ckpt": [None],
        "artifacts/student.pkl": [None],
        "artifacts/vectorizer.pkl": [None],
        "config.json": CONFIGS,
        "evaluation_report.json": REPORTS,
        **dict.fromkeys(
            ["artifacts/metrics.json", "metrics.json", "results.json"], METRICS
        ),
    }
    return [
        {
            "run_id": run,
            "file_path": path,
            "size_bytes": rng.choice([None, 999_999, 10**6, 10**6, 10**9]),
            "file_text": rng.choice(texts),
            # 02:30 on 9 March falls in the DST gap of the test session's time zone.
            "modified_at": at(1610.5 + version * 1e-4),
        }
        for run, (path, texts) in product(range(80), contents_by_path.items())
        for version in rng.sample(range(6), rng.choice([0, 1, 1, 1, 2]))
    ] + [{"run_id": 99, "file_path": "console.log", "modified_at": at()}]


def _generate_registry_log(rng: random.Random) -> list[dict]:
    model_ids = [
        *(f"m{i}" for i in range(40)),
        "flat",
        "",
        ' a,"b"\\\r\nc ',
        "#1",
        "it's ${x}",
    ]
    events = []
    for event_id in rng.sample(range(-100, 900), 150):
        event = {
            "event_id": event_id,
            "model_id": rng.choice(model_ids),
            "event_kind": "delete",
        }
        if rng.random() < 0.85:
            event |= {
                "event_kind": "register",
                "model_type": rng.choice(
                    ["linear", "random_forest"] * 3 + ["best_overall", None]
                ),
                "task_type": rng.choice(
                    ["classification", "regression"] * 4 + ["Regression", ""]
                ),
                "description": rng.choice(["", 'a, "b"\\\n', None]),
                "metrics": rng.choice(METRICS),
                **{
                    x: rng.choice(["a/b", "c", None])
                    for x in ("model_path", "vectorizer_path")
                },
                "config_path": "d" * (len(events) % 41),
            }
        events.append({**event, "created_at": at(rng.randrange(6))})
    return events


def _generate_saved_models(rng: random.Random) -> dict[str, list[dict]]:
    feature_ids = rng.sample(range(-3, 1000), len(TERMS))
    node_ids = iter(rng.sample(range(-2, 500), 502))
    nodes = []

    def build_subtree(model: dict, depth: int) -> int:
        node = {
            **model,
            "node_id": next(node_ids),
            "is_leaf": depth == 0,
            "left_id": build_subtree(model, depth - 1) if depth else -1,
            "right_id": build_subtree(model, rng.randrange(depth)) if depth else -1,
            "feature_id": rng.choice(feature_ids) if depth else -2,
            "threshold": rng.choice([-0.5, 0.0, 0.0, 0.31, 0.62, 1.0]),
            "impurity": rng.random(),
            "n_samples": 3**depth,
            "weight": 3.0**depth,
            "mean_target": rng.choice([0.0, 0.5, 1.0, rng.random(), rng.random()]),
        }
        nodes.append(node)
        return node["node_id"]

    tree_depths = {"deep": [6], "stump": [1], "bare": [0], "woods": [3, 0, 2] * 7}
    for model_id, depths in tree_depths.items():
        model_type = "random_forest" if len(depths) > 1 else "decision_tree"
        model = {
            "model_id": model_id,
            "model_type": model_type,
            "task_type": "classification",
        }
        for tree_index, depth in enumerate(depths):
            build_subtree({**model, "tree_no": 5 * tree_index + 2}, depth)
    weights = [
        {
            "model_id": model_id,
            "task_type": task,
            "feature_id": feature,
            "coef": rng.choice(coefs),
        }
        for model_id, task, features, coefs in [
            ("logistic", "classification", [None, *feature_ids], [-1.5, 1.5, 0.0]),
            ("ridge", "regression", feature_ids[:4], [-0.7, 1.9]),
            ("constant", "classification", [None], [0.2]),
        ]
        for feature in features
    ]
    terms = [
        {"feature_id": feature_id, "term": term, "idf": rng.choice([1.0, 1.0, 2.5])}
        for feature_id, term in zip(feature_ids, TERMS)
    ]
    return {"saved_terms": terms, "saved_nodes": nodes, "saved_weights": weights}


def tables() -> dict[str, list[dict]]:
    """Return shuffled rows for each table, duplicating 20% of the rows in append-only tables."""
    rng = random.Random(7)
    append_only = {
        "reviews": _generate_reviews(rng),
        **_generate_model_outputs(rng),
        "scalar_logs": _generate_scalar_logs(rng),
        "sweep_results": _generate_sweep_results(rng),
        "run_files": _generate_run_files(rng),
        "registry_log": _generate_registry_log(rng),
    }
    data = {
        name: rows + rng.sample(rows, len(rows) // 5)
        for name, rows in append_only.items()
    }
    data |= {
        "stop_words": [{"word": x} for x in ("the", "not", "it's")],
        **_generate_saved_models(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in data.items()}


def write(data_dir: Path) -> str:
    """Write all tables to ``data_dir`` and return its path."""
    for name, rows in tables().items():
        append_table_file(data_dir, name, rows)
    return str(data_dir)

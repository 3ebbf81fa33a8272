"""Test that streaming results match batch results regardless of micro-batching or crashes."""

import pytest
from pyspark.sql.streaming import DataStreamWriter

from stillroom.registry.store import Registry
from stillroom.sources.tables import SCHEMAS, create_local_df
from stillroom.streaming import registry, results_sql, reviews, students, teacher
from tests import awkward
from tests.support import (
    append_table_file,
    assert_same_rows,
    at,
    load_json,
    get_selected_params,
    run_duckdb_query,
)
from tests.test_registry import delete, register

STREAMING_JOBS = {
    reviews.stream_score_reviews: (results_sql.REVIEW_SCORES, ["reviews"]),
    reviews.stream_idf_refresh: (results_sql.REFRESHED_IDF, ["reviews"]),
    teacher.stream_teacher_upsert: (
        results_sql.CURRENT_SOFT_TARGETS,
        ["teacher_logits"],
    ),
    teacher.stream_early_stopping: (results_sql.STOP_DECISIONS, ["scalar_logs"]),
    students.stream_running_accuracy: (
        results_sql.RUNNING_ACCURACY,
        ["student_scores"],
    ),
    students.stream_fidelity_daily: (
        results_sql.DAILY_FIDELITY,
        ["student_scores", "teacher_logits"],
    ),
    registry.stream_registry_best: (results_sql.BEST_MODELS, ["registry_log"]),
}


def run_three_batches_with_replay(spark, job, data_dir):
    """Run the job in three micro-batches, deleting the second commit to force a replay."""
    tables = awkward.tables()
    streaming_tables = STREAMING_JOBS[job][1]
    output_dir = data_dir / "out"
    for name in tables.keys() - streaming_tables:
        append_table_file(data_dir, name, tables[name])
    for batch_id in range(3):
        for name in streaming_tables:
            append_table_file(data_dir, name, tables[name][batch_id::3])
        result_df = job(spark, str(data_dir), str(output_dir))
        if batch_id == 1:
            for commit_file in ("1", ".1.crc"):
                (output_dir / "progress/commits" / commit_file).unlink()
    return result_df


def test_registry_stream_updates_best_model_index_incrementally(
    spark, tmp_path, monkeypatch
):
    store = Registry(spark, str(tmp_path))
    full_scans = []
    monkeypatch.setattr(
        store, "entries", lambda: full_scans.append(1) or Registry.entries(store)
    )
    steps = [
        (register(1, "a", accuracy=0.7), "a", 1),
        (register(2, "b", accuracy=0.6), "a", 1),
        (register(3, "c", accuracy=0.8), "c", 1),
        (delete(4, "a"), "c", 1),
        (delete(5, "c"), "b", 2),
    ]
    for event, best_model_id, n_full_scans in steps:
        store.follow(create_local_df(spark, [event], SCHEMAS["registry_log"]))
        assert (
            load_json(tmp_path / "best_models.json")["classification"]["linear"]
            == best_model_id
        )
        assert len(full_scans) == n_full_scans


@pytest.fixture
def finished(monkeypatch):
    """Record the streaming queries started during a test."""
    queries = []
    original_start = DataStreamWriter.start

    def recording_start(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", recording_start)
    return queries


def test_micro_batch_updates_state_only_for_its_keys(spark, tmp_path, finished):
    def make_scores(review_ids, score, hour):
        base_row = {
            "model_id": "m",
            "task_type": "classification",
            "scored_at": at(hour),
        }
        return [{**base_row, "review_id": k, "score": score} for k in review_ids]

    positive_reviews = [
        {"review_id": k, "split": "test", "label": 1} for k in range(9000)
    ]
    append_table_file(tmp_path, "reviews", positive_reviews)
    sparse_updates = [
        *make_scores(range(0, 9000, 10), 0.1, 2),
        *make_scores(range(1, 9000, 90), 0.1, 0),
    ]
    for batch in (make_scores(range(9000), 0.9, 1), sparse_updates):
        input_dir = append_table_file(tmp_path, "student_scores", batch)
        result = students.stream_running_accuracy(
            spark, input_dir, f"{tmp_path}/out"
        ).first()
    assert (result.n, result.n_correct) == (9000, 8100)
    [state] = finished[-1].lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (9000, 1000)


@pytest.mark.parametrize(
    "job", [reviews.stream_score_reviews, reviews.stream_idf_refresh]
)
def test_streams_do_not_shuffle_text(spark, awkward_dir, finished, job):
    job(spark, awkward_dir)
    node = finished[-1]._jsq.streamingQuery().lastExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert not {"text", "features"} & set(node.schema().fieldNames())


@pytest.fixture(scope="module")
def results(request, spark, pool, tiny, tmp_path_factory):
    def run_job_and_reference(job, feed, work_dir):
        if feed == "at_once":
            return job(spark, tiny).toArrow(), run_duckdb_query(
                tiny, STREAMING_JOBS[job][0]
            )
        actual = run_three_batches_with_replay(spark, job, work_dir).toArrow()
        return actual, run_duckdb_query(str(work_dir), STREAMING_JOBS[job][0])

    return {
        (job, feed): pool.submit(
            run_job_and_reference, job, feed, tmp_path_factory.mktemp("stream")
        )
        for job, feed in get_selected_params(request, "job", "feed")
    }


@pytest.mark.parametrize("feed", ["at_once", "in_batches"])
@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_stream_result_matches_reference_sql(results, job, feed):
    actual, expected = results[job, feed].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)

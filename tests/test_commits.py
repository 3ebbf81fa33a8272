"""Tests for concurrent writes to a table and to the model registry."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from stillroom.plans import registry as jobs
from stillroom.plans import registry_sql
from stillroom.registry.store import Registry
from stillroom.sources import commits, files
from stillroom.sources.tables import SCHEMAS, create_local_df
from tests.support import assert_same_rows, load_json, run_duckdb_query
from tests.test_registry import REGISTRY_LOG, register


def test_concurrent_claims_have_one_winner_and_preserve_all_directories(
    spark, tmp_path, monkeypatch
):
    barrier = Barrier(6)
    original_exists = files.exists
    target = f"{tmp_path}/place"

    def exists_with_barrier(session, path):
        path_exists = original_exists(session, path)
        if path == target:
            barrier.wait()
        return path_exists

    def claim_target(writer_id):
        files.write_json(spark, f"{tmp_path}/_own-{writer_id}/owner", writer_id)
        return files.claim(spark, f"{tmp_path}/_own-{writer_id}", target)

    monkeypatch.setattr(files, "exists", exists_with_barrier)
    with ThreadPoolExecutor(6) as pool:
        paths = list(pool.map(claim_target, range(6)))
    assert paths.count(target) == 1
    assert [load_json(f"{path}/owner") for path in paths] == list(range(6))


@pytest.mark.parametrize(("rival_id", "n_makings"), [(9, 1), (1, 2)])
def test_commit_retry_recomputes_rows_only_on_key_conflict(
    spark, tmp_path, rival_id, n_makings
):
    log = commits.CommitLog(spark, str(tmp_path), "id bigint", "id")
    snapshots = []

    def get_new_ids(existing_df):
        if not snapshots:
            log.commit(lambda _: spark.range(rival_id, rival_id + 1, 1, 1))
        snapshots.append(existing_df)
        return spark.range(0, 2, 1, 1).join(existing_df, "id", "left_anti")

    assert log.commit(get_new_ids) == 1 and len(snapshots) == n_makings
    assert sorted(log.read().collect()) == sorted({0: 1, 1: 1, rival_id: 0}.items())
    assert log.commit(get_new_ids) is None and len(list(tmp_path.iterdir())) == 2


def test_failed_commit_is_not_visible_and_does_not_block_later_commits(
    spark, tmp_path, monkeypatch
):
    log = commits.CommitLog(spark, str(tmp_path), "id bigint", "id")
    with monkeypatch.context() as patch, pytest.raises(commits.CommitConflict):
        patch.setattr(commits, "MAX_ATTEMPTS", 2)
        patch.setattr(files, "claim", lambda session, staging_dir, target: staging_dir)
        log.commit(lambda _: spark.range(0, 5, 1, 1))
    assert (
        log.commit(lambda _: spark.range(0, 1, 1, 1)) == 0 and log.read().count() == 1
    )


def test_concurrent_metric_merges_preserve_both_updates(spark, tmp_path, monkeypatch):
    writer_a = Registry(spark, tmp_path)
    writer_b = Registry(spark, tmp_path)
    original_claim = files.claim
    writer_a.apply(create_local_df(spark, REGISTRY_LOG, SCHEMAS["registry_log"]))

    def claim_after_concurrent_merge(*args):
        monkeypatch.undo()
        writer_b.merge_metrics(
            spark.sql("SELECT 'a' AS model_id, map('r2', 2D) AS measured")
        )
        return original_claim(*args)

    monkeypatch.setattr(files, "claim", claim_after_concurrent_merge)
    writer_a.merge_metrics(
        spark.sql("SELECT 'a' AS model_id, map('rmse', 1D) AS measured")
    )
    assert writer_a.get("a").metrics == {"accuracy": 0.9, "f1": 0.1, "r2": 2, "rmse": 1}


def test_late_command_does_not_mask_best_model_in_same_batch(spark, tmp_path):
    registry = Registry(spark, tmp_path)
    first_batch = [register(5, "a", accuracy=0.5), register(6, "b", accuracy=0.1)]
    for batch in (
        first_batch,
        [register(1, "b", accuracy=0.9), register(7, "c", accuracy=0.7)],
    ):
        registry.follow(create_local_df(spark, batch, SCHEMAS["registry_log"]))
    assert load_json(tmp_path / "best_models.json")["classification"]["linear"] == "c"


def test_parallel_writers_commit_all_commands(spark, tiny, tmp_path):
    actual = jobs.registry_parallel_writers(spark, tiny, str(tmp_path)).toArrow()
    assert_same_rows(
        actual.drop_columns("commit_no"),
        run_duckdb_query(tiny, registry_sql.STORED_HISTORY),
    )
    quarter_sql = "SELECT event_id, quarter(make_timestamp(epoch_us(created_at))) AS q FROM registry_log"
    events = actual.to_pandas().merge(run_duckdb_query(tiny, quarter_sql).to_pandas())
    batch_commits = events.groupby(["writer_no", "q"]).commit_no
    assert (batch_commits.nunique() == 1).all() and sorted(batch_commits.first()) == [
        *range(len(batch_commits))
    ]
    assert batch_commits.first().groupby("writer_no").is_monotonic_increasing.all()
    index = load_json(tmp_path / "registry/best_models.json")
    best_model_ids = {
        model_id
        for best_by_type in index.values()
        for model_id in best_by_type.values()
    }
    assert best_model_ids == set(events.model_id[events.is_best])

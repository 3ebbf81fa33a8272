"""Test input readers and fault-tolerant, idempotent output writes."""

from functools import partial
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from stillroom.operators.ordering import summed
from stillroom.sources import files
from stillroom.sources.records import read_records, write_records
from stillroom.sources.stored import VersionedTable, current_version, new_version
from stillroom.sources.tables import (
    collect_bounded,
    create_local_df,
    read_validated_table,
)
from tests.support import append_table_file, to_arrow_table, assert_same_rows, at


def test_schema_validation_reports_missing_and_mistyped_columns(spark, tmp_path):
    table = to_arrow_table("reviews", [{"review_id": 1}]).drop_columns(
        ["genre", "label"]
    )
    input_dir = append_table_file(
        tmp_path, "reviews", table.append_column("label", pa.array(["1"]))
    )
    with pytest.raises(ValueError, match="genre is missing.*label is string"):
        read_validated_table(spark, input_dir, "reviews")


def test_schema_validation_rejects_later_file_with_missing_column(spark, tmp_path):
    table = to_arrow_table("reviews", [{"review_id": 1, "text": "fine"}])
    for part in (table, table.drop_columns("text"), table):
        input_dir = append_table_file(tmp_path / "with space", "reviews", part)
    with pytest.raises(ValueError, match="part-1.parquet .* text is missing"):
        read_validated_table(spark, input_dir, "reviews")


def test_collect_bounded_enforces_row_limit(spark):
    assert collect_bounded(spark.range(5), "numbers", 5).num_rows == 5
    with pytest.raises(ValueError, match="more than 5 rows"):
        collect_bounded(spark.range(6), "numbers", 5)


@pytest.mark.parametrize("name", ["list.csv", "list.json", "list"])
def test_records_round_trip(spark, tmp_path, name):
    texts = ["", None, ' a,"b"\\\r\nc\n', "#first", "null"]
    records = [
        {"text": text, "x": 0.1 + i / 10, "at": at(1e-9)}
        for i, text in enumerate(texts)
    ]
    df = create_local_df(
        spark, [*records, {"text": "x"}], "text string, x double, at timestamp"
    )
    write_records(df, f"{tmp_path}/{name}")
    assert_same_rows(
        read_records(spark, f"{tmp_path}/{name}", df.schema), df, tolerance=0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_records(df, f"{tmp_path}/{name}")


def test_parts_merge_exactly_once_across_retries_and_compaction(spark, tmp_path):
    merge = partial(summed, keys=["key"])
    table = VersionedTable(
        spark, str(tmp_path), "key int, n bigint", merge, max_parts=2
    )
    assert table.read().count() == 0
    for batch_id in (0, 1, 1, 2, 2, 3, 4, 5):
        table.append(spark.sql(f"SELECT 1 AS key, {10**batch_id}L AS n"), batch_id)
    assert table.read().first().n == 111111
    assert [table.read(before=batch_id).first().n for batch_id in (1, 3, 5)] == [
        1,
        111,
        11111,
    ]
    compacted = [path.name.split("-")[:2] for path in sorted(tmp_path.glob("v*-[sw]*"))]
    assert compacted == [
        ["v00000001", "whole"],
        ["v00000003", "whole"],
        ["v00000005", "since4"],
    ]


def collect_with_scan_count(df):
    """Collect a DataFrame and return its rows with the total number of rows scanned."""
    rows = df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    scans = [
        leaves.apply(k)
        for k in range(leaves.size())
        if "Scan" in leaves.apply(k).nodeName()
    ]
    return rows, sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_small_batch_lookup_avoids_full_table_scan(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = VersionedTable(
        session, str(tmp_path), "id bigint", DataFrame.distinct, key="id"
    ).owned()
    monkeypatch.setattr(files, "matches_descending", None)
    table.append(session.range(400_000), 0).append(session.range(5, 10), 1)
    rows, n_scanned = collect_with_scan_count(
        table.touched_by(session.range(7, 10**6, 40_000), before=2)
    )
    assert sorted(row.id for row in rows) == list(range(7, 400_000, 40_000))
    assert n_scanned < 30_000


def test_failed_write_preserves_current_version(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table").replace(spark.range(3))
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('on purpose')) AS id")
        )
    assert table.read().count() == 3

    with pytest.raises(KeyError), new_version(
        spark, f"{tmp_path}/model"
    ) as version_dir:
        files.write_json(spark, f"{version_dir}/half.json", {})
        raise KeyError
    assert current_version(spark, f"{tmp_path}/model") is None


def test_cluster_requires_shared_checkpoint_dir():
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.checkpoint_root(SimpleNamespace(sparkContext=sc, conf={}))
    session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert files.checkpoint_root(session) == "hdfs:///work"


@pytest.mark.parametrize("name", ["..", "../x", "/etc", ""])
def test_sanitize_file_name_prevents_path_traversal(tmp_path, name):
    assert (tmp_path / files.sanitize_file_name(name)).resolve().parent == tmp_path

"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stillroom.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")


def data_dir(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 to sf0.1", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(hours: float = 0) -> datetime:
    """Return the timestamp ``hours`` after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def append_table_file(input_dir: Path, name: str, rows: list[dict] | pa.Table) -> str:
    """Append a Parquet file to a table under ``input_dir`` and return ``input_dir``."""
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else to_arrow_table(name, rows)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(input_dir)


def local(path: str | Path) -> Path:
    """Convert a Hadoop ``file:`` URI to a local path."""
    return Path(str(path).removeprefix("file:"))


def load_json(path: str | Path):
    """Load a JSON file written by a job."""
    return json.loads(local(path).read_text())


def get_selected_params(request: pytest.FixtureRequest, *names: str) -> list[tuple]:
    """Return the distinct parameter values of the module's selected tests that use the fixture."""
    cases = [
        tuple(item.callspec.params[name] for name in names)
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    return list(dict.fromkeys(cases))


def to_indexed_pandas(
    data: DataFrame | pa.Table, key: str | list[str] = "review_id"
) -> pd.DataFrame:
    """Convert a result to pandas, indexed and sorted by ``key``, which must be unique."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.to_pandas().set_index(key, verify_integrity=True).sort_index()


def run_duckdb_query(input_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``input_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(input_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns and rows, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        x.toArrow() if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    nested_cols = [
        field.name for field in actual.schema if pa.types.is_nested(field.type)
    ]
    exact_cols = [
        name for name in actual.column_names if name not in float_cols + nested_cols
    ]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols + nested_cols:
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        mismatches = [
            (row, *pair) for row, pair in enumerate(pairs) if pair[0] != pair[1]
        ]
        assert (
            not mismatches
        ), f"{name} differs in {len(mismatches)} rows: {mismatches[:3]}"
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        actual_values, expected_values = (
            x[name].cast(pa.float64()).to_numpy() for x in (actual, expected)
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=tolerance, atol=tolerance, err_msg=name
        )

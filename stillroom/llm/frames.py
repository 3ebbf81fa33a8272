"""DataFrame and SQL helpers shared by the operators."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillroom.sources.files import checkpoint_df

TEXT_OR_EMPTY = "coalesce(string(text), '')"
ROWS_PER_CHECKPOINT_FILE = 100_000


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once per row, however often ``body`` or its lambdas use it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def constant_array(values: Iterable[int]) -> Column:
    """Build a large integer array as a single constant instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with any input column."""
    return f"working_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    with_struct = rows.withColumn(temp_col, struct)
    fields = {
        name: F.col(temp_col)[name]
        for name in with_struct.schema[temp_col].dataType.names
    }
    return with_struct.withColumns(fields).drop(temp_col)


def compact_checkpoint(rows: DataFrame, expected_rows: int) -> DataFrame:
    """Coalesce and checkpoint narrow rows so that file creation does not dominate iterative jobs.

    The tasks that write the files also compute the rows, so the target is at least one per core.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return checkpoint_df(
        rows.coalesce(max(n_cores, 1 + expected_rows // ROWS_PER_CHECKPOINT_FILE))
    )

"""Find the UTC calendar quarters present in a timestamp column."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from stillroom.functions.sql import literal
from stillroom.functions.utc import utc_date
from stillroom.sources.tables import collect_bounded

MAX_QUARTERS = 40_000


class Quarter(NamedTuple):
    """A quarter such as '2025-Q1', with SQL expressions for its inclusive start and exclusive end."""

    name: str
    start: str
    end: str

    def holds(self, timestamp_col: str) -> str:
        """Return a SQL predicate for this quarter that can be pushed down to the Parquet scan."""
        return f"({timestamp_col} >= {self.start} AND {timestamp_col} < {self.end})"


def quarters(df: DataFrame, timestamp_col: str) -> list[Quarter]:
    """Return the distinct quarters in ``timestamp_col``, oldest first."""
    start_dates = (
        df.selectExpr(f"trunc({utc_date(timestamp_col)}, 'quarter') AS day")
        .dropna()
        .distinct()
    )
    quarter_bounds = start_dates.selectExpr(
        "concat(year(day), '-Q', quarter(day)) AS name",
        "unix_date(day) AS first_day",
        "unix_date(add_months(day, 3)) AS next_day",
    )
    quarter_table = collect_bounded(quarter_bounds, "quarters", MAX_QUARTERS).sort_by(
        "first_day"
    )
    return [
        Quarter(
            name, *(f"timestamp_seconds({literal(86_400 * day)})" for day in bounds)
        )
        for name, *bounds in zip(*quarter_table.to_pydict().values())
    ]

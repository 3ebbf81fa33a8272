"""Order-dependent transformations that stay parallel when keys are skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillroom.functions.sql import to_columns
from stillroom.sources.files import checkpoint_df

# Maps each output column name to its aggregate function (sum, min or max) and input expression.
Aggregates = Mapping[str, tuple[str, str]]

# SQL templates that combine the aggregate of all preceding slices with the current running value.
_CARRY_TEMPLATES = {
    "sum": "coalesce({}, 0) + {}",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def latest(
    rows: DataFrame, keys: Sequence[str], order: str | Sequence[str], *aggregates: str
) -> DataFrame:
    """Return the row with the greatest ``order`` per key, plus ``aggregates`` over the key's rows.

    This uses an aggregation instead of a window, so a hot key is reduced to one row per task before
    the shuffle. ``order`` is one or more SQL expressions; rows that tie on it must be duplicates.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    if isinstance(order, str):
        # One max_by per column allows column pruning and avoids a sort for numeric columns.
        latest_exprs = [f"max_by({name}, {order}) AS {name}" for name in value_cols]
        return rows.groupBy(*keys).agg(*to_columns(*latest_exprs, *aggregates))
    latest_expr = (
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order)})) AS picked"
    )
    grouped = rows.groupBy(*keys).agg(*to_columns(latest_expr, *aggregates))
    return grouped.selectExpr(*keys, "picked.*", *grouped.columns[len(keys) + 1 :])


def summed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key."""
    sum_exprs = [f"sum({name}) AS {name}" for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*to_columns(*sum_exprs))


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked in ``place``. Tasks shuffle only their local top ``n``."""
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS place"
    )
    return rows.selectExpr("*", rank_expr).filter(f"place <= {n}")


def with_range_slices(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition rows into slices of similar size and add the partition id as ``slice_no``.

    The range boundaries are sampled, so checkpoint the result before reusing it.
    """
    return rows.repartitionByRange(*order).selectExpr(
        "*", "spark_partition_id() AS slice_no"
    )


def _with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    aggregates: Aggregates,
) -> DataFrame:
    """Add running aggregates per key with a plain window, for groups known to be of modest size."""
    window = Window.partitionBy(*keys).orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    agg_exprs = {
        name: F.expr(f"{function}({value})")
        for name, (function, value) in aggregates.items()
    }
    return rows.withColumns(
        {name: expr.over(window) for name, expr in agg_exprs.items()}
    )


def with_running_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    aggregates: Aggregates,
) -> DataFrame:
    """Add running aggregates per key without shuffling all of a key's rows to one task.

    ``sliced`` must have no null keys and a ``slice_no`` that is non-decreasing in ``order``. Each
    slice is aggregated independently and then combined with a per-slice summary table, which also
    supplies ``<name>_total``, the aggregate over all of the key's rows.
    """
    slice_keys = [*keys, "slice_no"]
    key_window = f"PARTITION BY {', '.join(keys)}" if keys else ""
    preceding_window = f"{key_window} ORDER BY slice_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    slice_exprs = []
    carry_exprs = []
    output_exprs = []
    for name, (function, value) in aggregates.items():
        slice_exprs.append(f"{function}({value}) AS {name}")
        carry_exprs.append(
            f"{function}({name}) OVER ({preceding_window}) AS {name}_before"
        )
        carry_exprs.append(f"{function}({name}) OVER ({key_window}) AS {name}_total")
        output_exprs += [
            f"{_CARRY_TEMPLATES[function].format(f'{name}_before', name)} AS {name}",
            f"{name}_total",
        ]

    slice_summary = (
        sliced.groupBy(*slice_keys)
        .agg(*to_columns(*slice_exprs))
        .selectExpr(*slice_keys, *carry_exprs)
    )
    windowed = _with_window_aggregates(sliced, slice_keys, order, aggregates)
    return windowed.join(slice_summary, slice_keys).selectExpr(
        *sliced.columns, *output_exprs
    )


def with_next_value(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value_expr: str
) -> DataFrame:
    """Add ``next``, the lead of ``value_expr`` within each key, or null for the key's last row.

    Keys and values must be non-null. The last row of a slice gets its value from a lookup table of
    each slice's first row.
    """
    sliced = checkpoint_df(
        with_range_slices(rows.selectExpr("*", f"{value_expr} AS own"), [*keys, *order])
    )
    slice_keys = [*keys, "slice_no"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    first_rows = sliced.withColumn("place", F.row_number().over(slice_window)).filter(
        "place = 1"
    )
    next_slice_value = F.lead("own").over(Window.partitionBy(*keys).orderBy("slice_no"))
    windowed = sliced.withColumn("next", F.lead("own").over(slice_window))
    joined = windowed.join(
        first_rows.select(*slice_keys, next_slice_value.alias("carried")), slice_keys
    )
    return joined.selectExpr(*rows.columns, "coalesce(next, carried) AS next")


def with_row_number(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Add ``place``, a global 1-based row number. ``order`` must have no ties."""
    sliced = checkpoint_df(with_range_slices(rows, order))
    return with_running_aggregates(sliced, [], order, {"place": ("sum", "1L")}).drop(
        "slice_no", "place_total"
    )

"""Helpers for rendering SQL literals and identifiers."""

from __future__ import annotations

from collections.abc import Iterable
from numbers import Integral

from pyspark.sql import Column
from pyspark.sql import functions as F

# '$' is escaped because Spark substitutes ${...} even inside string literals.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | float) -> str:
    """Render a value as a string, bigint or double SQL literal that round-trips exactly."""
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    if isinstance(value, Integral):
        return f"({value}L)"
    return f"double('{float(value)!r}')"


def literal_list(values: Iterable[str | float]) -> str:
    """Render values as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so it can contain dots, slashes or any other character."""
    return "`" + name.replace("`", "``") + "`"


def to_columns(*exprs: str) -> list[Column]:
    """Convert SQL expressions to Columns for methods that reject SQL strings, such as ``agg``."""
    return [F.expr(expr) for expr in exprs]

"""Helpers for building Column and SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str | None) -> str:
    """Return a SQL string literal, hex-encoded so that no character needs escaping."""
    return "NULL" if value is None else f"CAST(X'{value.encode().hex()}' AS string)"


def number_literal(value: float) -> str:
    """Return a SQL double literal; a plain ``0.5`` would be parsed as a decimal."""
    return f"{float(value)!r}D"


def double_array_sql(names: Iterable[str]) -> str:
    """Return a SQL expression that combines numeric columns into an ``array<double>``."""
    return f"CAST(array({', '.join(map(quoted, names))}) AS array<double>)"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def as_expr(expr: Column | str) -> Column:
    """Convert a SQL expression string to a Column; return a Column unchanged."""
    return F.expr(expr) if isinstance(expr, str) else expr


def aliased_columns(**exprs: Column | str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="SQL"`` or ``name=column``."""
    return [
        (
            F.expr(f"{expr} AS {quoted(name)}")
            if isinstance(expr, str)
            else expr.alias(name)
        )
        for name, expr in exprs.items()
    ]


def constant(value: Any, data_type: str) -> Column:
    """Convert an arbitrarily nested list or dict to a single array, map or struct literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def case_when(
    rules: Iterable[tuple[Column | str, Any]], otherwise: Any = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` rules; the first match wins."""
    result = None
    for condition, value in rules:
        result = (F if result is None else result).when(as_expr(condition), value)
    return F.lit(otherwise) if result is None else result.otherwise(otherwise)

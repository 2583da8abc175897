"""Helpers for referencing columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a literal column name, including dots and spaces, to a Column; pass Columns through."""
    return F.col(quote_identifier(column)) if isinstance(column, str) else column


def with_pushdown_barrier(expr: Column, name: str) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute an expensive column.

    Spark pushes a filter below a projection by inlining the expression at every reference,
    but it cannot push down a filter on a generator's output. Use at most one per `select`.
    """
    return F.explode(F.array(expr)).alias(name)


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"

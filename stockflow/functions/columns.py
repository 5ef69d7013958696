"""General-purpose column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def total(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(col), F.lit(0))


def sums(*measures: str) -> list[Column]:
    """Return a sum expression for each measure, aliased to its column name."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in measures]


def quotient(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, truncating towards zero. Exact over the full bigint range."""
    return F.call_function("div", to_column(dividend), F.lit(divisor))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    denominator = to_column(denominator)
    return F.when(denominator > 0, to_column(numerator) / denominator)


def snap_to_zero(col: ColumnOrName, tolerance: float) -> Column:
    """Replace values within `tolerance` of zero with 0.0 to remove floating-point noise."""
    col = to_column(col)
    return F.when(F.abs(col) <= tolerance, 0.0).otherwise(col)


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns and their null flags, since Spark's hash skips nulls."""
    return F.xxhash64(F.lit(seed), *columns, *(F.isnull(name) for name in columns))


def prevent_filter_pushdown(*exprs: Column) -> Column:
    """Prevent expensive expressions from being duplicated in downstream filters.

    Spark pushes a filter below a projection by inlining the projected expression, but never
    below a generator that produces the filtered column. This generator yields exactly one row.
    """
    return F.stack(F.lit(1), *exprs)

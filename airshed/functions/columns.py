"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters don't recompute an expensive expression.

    Spark pushes a filter below a projection by inlining the projected expression at each
    reference. It can't do this for the output of a generator.
    """
    return explode(array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is used repeatedly."""
    return transform(array(value), lambda x: func(x))[0]

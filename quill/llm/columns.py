"""Column expressions that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def without(values: Column, positions: Column) -> Column:
    """An array without the elements at the given positions."""
    return bound(positions, lambda gone: F.filter(values, lambda _, i: ~F.array_contains(gone, i)))


def record(**fields: Column) -> Column:
    """A struct; unlike aliases, its field names also hold inside lambda functions."""
    return F.named_struct(*[part for name, value in fields.items() for part in (F.lit(name), value)])

"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `agg`, `select` and `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def zero_if_null(column: Column | str) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(column, F.lit(0))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return zero_if_null(F.sum(column))


def share(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return zero_if_null(F.try_divide(numerator, denominator))


def first_matching_rule(
    rules: Mapping[str, str], otherwise: str | None = None
) -> Column:
    """Return the name of the first rule whose SQL condition is true, or `otherwise` if none match."""
    return F.coalesce(
        *[F.when(F.expr(condition), name) for name, condition in rules.items()],
        F.lit(otherwise),
    )


def explode_rows(*rows: Mapping[str, Column]) -> Column:
    """Build a `select` expression that explodes each input row into `rows`, which must have the same fields."""
    return F.inline(F.array(*[F.struct(*alias_columns(**row)) for row in rows]))

"""Joins: lookups against a small dimension and the semi-join to a maximum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when it holds at most this many rows; a zone lookup has
# a few hundred. Beyond the bound the join is left to the planner (sort-merge or, with
# adaptive execution, a runtime broadcast after the real size is known).
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast after proving it holds at most ``max_rows`` rows.

    The proof reads at most ``max_rows + 1`` rows (a limit, so the scan stops early).
    A side that fails it is returned unmarked and joins by shuffle.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def is_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    fk: str,
    pk: str,
    *,
    max_dim_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left outer equi-join of ``fact.fk`` to ``dim.pk``.

    Unmatched and null keys give nulls; duplicate dimension keys multiply fact rows,
    exactly as SQL's ``LEFT JOIN`` does. ``dim``'s key column is dropped from the result.
    """
    side = bounded_broadcast(dim, max_dim_rows)
    return fact.join(side, fact[fk] == side[pk], "left").drop(side[pk])


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals the column's maximum; every tie is kept.

    ``NaN`` is read as missing. The maximum is a scalar subquery, so once it is known the
    scan itself filters on it and decodes whole rows only where a row group can hold it.
    Empty if every value is missing.
    """
    top = df.agg(F.max(nan_as_null(F.col(column)))).scalar()
    return df.where(F.col(column) == top)


def nan_as_null(c: Column) -> Column:
    """``NaN`` becomes ``null``, so ``max``/``avg`` skip it like a missing value."""
    return F.when(~F.isnan(c), c)

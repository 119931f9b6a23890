"""Aggregations, rankings and top-k.

Every aggregate here is declared with ``groupBy().agg()``, so Spark plans a partial
aggregate per task (map-side combine) before the shuffle: a hot key costs one partial
row per task, not one row per trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.dates import day_of
from farebox.operators.joins import nan_as_null


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """Global ``count(1)``: one row, 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def max_value(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Global maximum; skips nulls and NaN; null on empty input."""
    return df.agg(F.max(nan_as_null(F.col(column))).alias(name or column))


def count_by(df: DataFrame, key: Column | str, column: Column | str | None = None, name: str = "count") -> DataFrame:
    """Count per key; null keys form one group. With ``column``, counts its non-null values."""
    counted = F.count(F.lit(1)) if column is None else F.count(_col(column))
    return df.groupBy(key).agg(counted.alias(name))


def avg_by(df: DataFrame, key: Column | str, column: Column | str, name: str = "avg") -> DataFrame:
    """Mean per key, skipping nulls."""
    return df.groupBy(key).agg(F.avg(_col(column)).alias(name))


def count_by_keys(df: DataFrame, name: str = "count", **keys: Column) -> DataFrame:
    """Row count over several derived keys, grouped by their aliases."""
    return df.groupBy(*[c.alias(k) for k, c in keys.items()]).agg(F.count(F.lit(1)).alias(name))


def daily_max(df: DataFrame, ts: str, column: str, day_name: str = "pickup_date", name: str = "max") -> DataFrame:
    """Largest ``column`` per calendar day of ``ts`` (NaN read as missing)."""
    return df.groupBy(day_of(ts).alias(day_name)).agg(F.max(nan_as_null(F.col(column))).alias(name))


def order_by_metric(df: DataFrame, metric: str, tiebreak: Sequence[str] = (), nulls_first: bool = True) -> DataFrame:
    """Sorts descending on ``metric``; null metrics first (the Postgres ``DESC`` rule) by default."""
    m = F.desc_nulls_first(metric) if nulls_first else F.desc_nulls_last(metric)
    return df.orderBy(m, *[F.asc_nulls_last(t) for t in tiebreak])


def top_k(df: DataFrame, metric: str, tiebreak: Sequence[str] = (), k: int = 1) -> DataFrame:
    """The ``k`` best rows by ``metric`` descending; a null metric never beats a value.

    Ties are broken by ``tiebreak`` ascending with nulls last. Planned as
    ``TakeOrderedAndProject``: each task keeps its own best ``k``, never a full sort.
    """
    return order_by_metric(df, metric, tiebreak, nulls_first=False).limit(k)

"""Row filters that reach the Parquet scan as pushed predicates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.dates import day_range


def filter_day(df: DataFrame, ts: str, day: str | _dt.date, date_column: str | None = None) -> DataFrame:
    """Rows whose ``ts`` falls on calendar ``day``; null timestamps never match.

    Written as a half-open timestamp range pushed to the reader. A pushed filter on a
    zone-less timestamp does not skip Parquet row groups. Where the data also carries the
    day of ``ts`` as a ``date`` column (as the curated table does for pickups), name it in
    ``date_column``: the same day is filtered there too, and row groups of other days are
    skipped.
    """
    cond = day_range(ts, day)
    if date_column:
        day_value = day if isinstance(day, _dt.date) else _dt.date.fromisoformat(day)
        cond = cond & (F.col(date_column) == F.lit(day_value))
    return df.where(cond)


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows where every named column equals its value (case-sensitive, joined by ``AND``)."""
    if not values:
        return df
    cond = None
    for name, value in values.items():
        term = F.col(name) == F.lit(value)
        cond = term if cond is None else cond & term
    return df.where(cond)

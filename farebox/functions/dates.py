"""Date and period expressions.

Trip timestamps carry no zone (``timestamp_ntz``), so no expression here converts
between zones: a calendar day is the wall-clock day written in the feed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A monthly file is named <dataset>_tripdata_<yyyy>-<MM>.<suffix>; the period is the yyyy-MM part.
FILE_PERIOD_PATTERN = r"_(\d{4})-(\d{2})\.[^/]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_date(day: str | _dt.date) -> _dt.date:
    return day if isinstance(day, _dt.date) else _dt.date.fromisoformat(day)


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp (``DATE(ts)`` / ``ts::date``)."""
    return F.to_date(_col(ts))


def day_range(ts: Column | str, day: str | _dt.date) -> Column:
    """``ts`` lies in ``[day 00:00, day+1 00:00)``.

    Written as a half-open range of timestamp literals instead of ``to_date(ts) = day``
    so the comparison reaches the Parquet reader as two pushed filters.
    """
    start = _as_date(day)
    end = start + _dt.timedelta(days=1)
    ts = _col(ts)
    return (ts >= F.lit(f"{start} 00:00:00").cast("timestamp_ntz")) & (
        ts < F.lit(f"{end} 00:00:00").cast("timestamp_ntz")
    )


def year_month_of(ts: Column | str) -> tuple[Column, Column]:
    """``EXTRACT(YEAR ...)`` and ``EXTRACT(MONTH ...)`` as ``bigint`` columns."""
    ts = _col(ts)
    return F.year(ts).cast("bigint"), F.month(ts).cast("bigint")


def _file_part(name: Column | str, group: int) -> Column:
    return F.regexp_extract(_col(name), FILE_PERIOD_PATTERN, group)


def file_year(name: Column | str) -> Column:
    """Year of the period named by a monthly file name, ``null`` if the name has none."""
    part = _file_part(name, 1)
    return F.when(part != "", part.cast("bigint"))


def file_month(name: Column | str) -> Column:
    """Month (1-12) of the period named by a monthly file name, ``null`` if none."""
    part = _file_part(name, 2)
    return F.when(part != "", part.cast("bigint"))


def file_period(name: Column | str) -> Column:
    """First day of the period named by a monthly file name, as a ``date``."""
    y, m = _file_part(name, 1), _file_part(name, 2)
    return F.when(y != "", F.make_date(y.cast("int"), m.cast("int"), F.lit(1)))


def period_start_ts(period: Column) -> Column:
    """Midnight of a period's first day as ``timestamp_ntz``."""
    return F.to_timestamp_ntz(F.date_format(period, "yyyy-MM-dd"))


def format_period(period: Column | str, pattern: str) -> Column:
    """Formats a period with a Spark datetime pattern such as ``yyyy-MM``, ``yyyy_MM`` or ``yyyy``."""
    return F.date_format(_col(period), pattern)


def month_range(start: str, end: str) -> Column:
    """Array of first days of every month from ``start`` to ``end`` (both ``yyyy-MM``), inclusive."""
    first = F.make_date(F.lit(int(start[:4])), F.lit(int(start[5:7])), F.lit(1))
    last = F.make_date(F.lit(int(end[:4])), F.lit(int(end[5:7])), F.lit(1))
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))

"""Column expressions built from Spark built-ins only (they stay inside whole-stage codegen)."""

from farebox.functions.dates import (
    day_of,
    day_range,
    file_month,
    file_period,
    file_year,
    format_period,
    month_range,
    period_start_ts,
    year_month_of,
)
from farebox.functions.text import (
    NULL_TOKENS,
    concat_skip_nulls,
    label_unknown,
    null_if_token,
    route_label,
)

__all__ = [
    "NULL_TOKENS",
    "concat_skip_nulls",
    "day_of",
    "day_range",
    "file_month",
    "file_period",
    "file_year",
    "format_period",
    "label_unknown",
    "month_range",
    "null_if_token",
    "period_start_ts",
    "route_label",
    "year_month_of",
]

"""DataFrame -> DataFrame building blocks."""

from farebox.operators.aggregates import (
    avg_by,
    count_by,
    count_by_keys,
    count_rows,
    daily_max,
    max_value,
    order_by_metric,
    top_k,
)
from farebox.operators.columns import (
    lowercase_columns,
    normalize_nulls,
    parse_timestamps,
    project,
    type_text_columns,
)
from farebox.operators.filters import filter_day, filter_equals
from farebox.operators.index import with_row_index
from farebox.operators.joins import bounded_broadcast, is_small, lookup_join, nan_as_null, rows_at_max
from farebox.operators.schema import union_widened, widen_type

__all__ = [
    "avg_by",
    "bounded_broadcast",
    "count_by",
    "count_by_keys",
    "count_rows",
    "daily_max",
    "filter_day",
    "filter_equals",
    "is_small",
    "lookup_join",
    "lowercase_columns",
    "max_value",
    "nan_as_null",
    "normalize_nulls",
    "order_by_metric",
    "parse_timestamps",
    "project",
    "rows_at_max",
    "top_k",
    "type_text_columns",
    "union_widened",
    "widen_type",
    "with_row_index",
]

"""Text expressions: null tokens, labels and concatenation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that CSV readers in the pandas tradition read as missing values (the pandas
# default ``na_values`` plus the empty string). Matching is exact and case-sensitive.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """``null`` where the text equals one of ``tokens`` exactly, else the text unchanged."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def concat_skip_nulls(*cols: Column | str) -> Column:
    """Concatenation that reads ``null`` as the empty string (the Postgres ``CONCAT`` rule)."""
    return F.concat_ws("", *[_col(c) for c in cols])


def label_unknown(c: Column | str, text: str = "Unknown") -> Column:
    """Shows a missing name as ``Unknown``."""
    return F.coalesce(_col(c), F.lit(text))


def route_label(pickup: Column | str, dropoff: Column | str, missing: str | None = None) -> Column:
    """``'<pickup> / <dropoff>'``; a missing name becomes ``missing``, or the empty string."""
    if missing is None:
        return concat_skip_nulls(pickup, F.lit(" / "), dropoff)
    return F.concat(label_unknown(pickup, missing), F.lit(" / "), label_unknown(dropoff, missing))

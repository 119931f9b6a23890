"""Comparing a loaded table with its source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_load(source: DataFrame, target: DataFrame, file_column: str = "src_file") -> DataFrame:
    """``(src_file, source_rows, target_rows, missing_rows, surplus_rows)`` for every file on either side.

    Whole rows are compared as a multiset: a row that the source holds more often is missing that
    many times, one that the target holds more often is surplus. Null equals null and NaN equals
    NaN. A column that only one side has fails the job. Equal rows are combined in every task before
    the one shuffle that comparing needs.
    """
    lacking = [f"{side} lacks {sorted(names)}" for side, names in (
        ("the target", set(source.columns) - set(target.columns)), ("the source", set(target.columns) - set(source.columns))) if names]
    if lacking:
        raise ValueError("cannot compare: " + "; ".join(lacking))
    columns = [F.col(f"`{c}`") for c in source.columns]
    sides = source.select(*columns, F.lit(1).alias("_s"), F.lit(0).alias("_t")).unionAll(
        target.select(*columns, F.lit(0).alias("_s"), F.lit(1).alias("_t")))
    rows = sides.groupBy(*columns).agg(F.sum("_s").alias("_s"), F.sum("_t").alias("_t"))
    more = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    return rows.groupBy(F.col(file_column).alias("src_file")).agg(
        F.sum("_s").alias("source_rows"), F.sum("_t").alias("target_rows"),
        more("_s", "_t").alias("missing_rows"), more("_t", "_s").alias("surplus_rows"))

"""Matching refunds with the charges that they cancel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.copies import each_copy

AMOUNTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge")


def settle_refunds(trips: DataFrame, amounts: tuple[str, ...] = AMOUNTS, total: str = "total_amount", file_column: str = "src_file") -> DataFrame:
    """All rows with ``status``: ``cancelled`` for a refund and the charge it cancels, ``open refund`` for other refunds, else ``trip``.

    A row with a total below 0 is a refund. It cancels a row with all amounts reversed and equal otherwise, except
    for the file; null equals null and NaN equals NaN. Each row is matched once at most, those of the smallest files first.

    Equal rows are counted in every task before the shuffle, matched by their counts and written out again, so
    repeated rows cost no more than single ones. What is compared file by file is one number for each file that holds the row.
    """
    refund = F.coalesce(F.col(total) < 0, F.lit(False))
    # Taken from 0, an amount changes its sign but 0 stays 0.
    reverse = lambda c: F.when(F.col("_refund"), F.lit(0.0) - F.col(c)).otherwise(F.col(c))
    charges = trips.withColumn("_refund", refund).withColumns({c: reverse(c) for c in amounts})
    columns = [F.col(f"`{c}`") for c in trips.columns]
    counted = charges.groupBy(*columns, "_refund").agg(F.count(F.lit(1)).alias("_rows"))
    same_trip = [F.col(f"`{c}`") for c in trips.columns if c != file_column]
    side = Window.partitionBy(*same_trip).orderBy("_refund", file_column)
    # Refunds sort after charges: a running sum numbers both sides without another sort.
    whole = Window.partitionBy(*same_trip)
    refunds, charged = F.sum(F.when(F.col("_refund"), F.col("_rows")).otherwise(0)).over(whole), F.sum(F.when(~F.col("_refund"), F.col("_rows")).otherwise(0)).over(whole)
    before = F.sum("_rows").over(side.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_rows")
    numbered = counted.select("*", refunds.alias("_refunds"), charged.alias("_charges"), before.alias("_before"))
    first = F.col("_before") - F.when(F.col("_refund"), F.col("_charges")).otherwise(0)
    matched = F.least("_refunds", "_charges") - first
    rows = each_copy(numbered.withColumn("_matched", matched), "_rows", "_number")
    status = F.when(F.col("_number") <= F.col("_matched"), "cancelled").when(F.col("_refund"), "open refund").otherwise("trip")
    return rows.withColumn("status", status).withColumns({c: reverse(c) for c in amounts}).select(*columns, "status")

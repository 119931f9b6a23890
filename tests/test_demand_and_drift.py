"""Cabs under way, forecasts, drifting columns and refunds, on small rows made for the tests."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from farebox.operators.copies import COPIES_AT_ONCE
from farebox.plans.drift import feed_drift
from farebox.plans.feeds import YELLOW
from farebox.plans.refunds import AMOUNTS, settle_refunds

CAB_COLUMNS = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID long, DOLocationID long, tip_amount double, total_amount double, src_file string"


def cabs(spark, times):
    rows = [(dt.datetime.fromisoformat(a), b and dt.datetime.fromisoformat(b), 1, 2, 0.0, 1.0, "f") for a, b in times]
    return {YELLOW: spark.createDataFrame(rows, CAB_COLUMNS)}


def test_drift_equals_the_difference_of_sorted_values(spark):
    rng = np.random.default_rng(7)
    rows = []
    for month, low, n in (("2019-01", 0, 40), ("2019-02", 3, 25), ("2019-04", 20, 1)):
        for i in range(n):
            value = float("nan") if i % 7 == 6 else None if i % 9 == 8 else float(rng.integers(low, low + 8)) / 2
            rows.append((value, int(rng.integers(5)), None, "t", f"yellow_tripdata_{month}.parquet"))
    frame = spark.createDataFrame(rows, "miles double, code long, never double, text string, src_file string")
    got = {(r.src_file[-15:-8], r.column_name): r for r in feed_drift({YELLOW: frame}).collect()}
    table = pd.DataFrame(rows, columns=["miles", "code", "never", "text", "file"]).astype({"never": float})
    assert len(got) == 2 * 3
    for (month, column), r in got.items():
        now, then = (table[table.file.str.contains(m)][column] for m in (month, {"2019-02": "2019-01", "2019-04": "2019-02"}[month]))
        assert (r.missing_share, r.previous_missing_share) == pytest.approx((now.isna().mean(), then.isna().mean()))
        a, b = np.sort(now.dropna()), np.sort(then.dropna())
        if column == "never":
            assert r.distance is None
        else:
            both = np.concatenate([a, b])
            assert r.distance == pytest.approx(np.abs(np.searchsorted(a, both, "right") / len(a) - np.searchsorted(b, both, "right") / len(b)).max())


def test_each_refund_cancels_one_charge(spark):
    amount = lambda total: [total, 0.0, None, float("nan"), 1.0 if total > 0 else -1.0, 0.0, total, 0.0]
    rows = [("a", *amount(5.0), "f2"), ("a", *amount(5.0), "f1"), ("a", *amount(5.0), "f1"), ("a", *amount(-5.0), "f3"), ("a", *amount(-5.0), "f1"),
            ("b", *amount(-5.0), "f1"), (None, *amount(7.0), "f1"), (None, *amount(-7.0), "f9"), (None, *amount(-7.0), "f8"), ("c", *amount(0.0), "f1")]
    frame = spark.createDataFrame(rows, "who string, " + ", ".join(f"{c} double" for c in AMOUNTS) + ", src_file string")
    many = frame.where("who = 'c'").select(F.lit("d").alias("who"), *[F.lit(-1.0 if c == "total_amount" else 0.0).alias(c) for c in AMOUNTS], "src_file").crossJoin(
        spark.range(COPIES_AT_ONCE + 2)).drop("id")
    charge = many.limit(1).withColumn("total_amount", F.lit(1.0))
    got = settle_refunds(frame.unionAll(many).unionAll(charge)).groupBy("who", "total_amount", "src_file", "status").count().collect()
    assert {tuple(r)[:4]: r["count"] for r in got} == {
        ("a", 5.0, "f1", "cancelled"): 2, ("a", 5.0, "f2", "trip"): 1, ("a", -5.0, "f1", "cancelled"): 1, ("a", -5.0, "f3", "cancelled"): 1,
        ("b", -5.0, "f1", "open refund"): 1, (None, 7.0, "f1", "cancelled"): 1, (None, -7.0, "f8", "cancelled"): 1, (None, -7.0, "f9", "open refund"): 1,
        ("c", 0.0, "f1", "trip"): 1, ("d", -1.0, "f1", "cancelled"): 1, ("d", -1.0, "f1", "open refund"): COPIES_AT_ONCE + 1, ("d", 1.0, "f1", "cancelled"): 1}

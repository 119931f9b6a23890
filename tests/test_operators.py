"""Building blocks: row index, type widening, text parsing, header case, broadcast checks."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import NULL_TOKENS, file_month, file_period, file_year, null_if_token, route_label
from farebox.operators import (
    bounded_broadcast,
    filter_day,
    filter_equals,
    lowercase_columns,
    type_text_columns,
    union_widened,
    widen_type,
    with_row_index,
)


def _write_files(folder: str, sizes: list[int]) -> list[tuple[str, int]]:
    """Parquet files with small row groups; returns (path, first value) per file."""
    out, start = [], 0
    for i, n in enumerate(sizes):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.table({"v": pa.array(range(start, start + n), pa.int64())}), path, row_group_size=97)
        out.append((path, start))
        start += n
    return out


def test_row_index_is_gapless_in_file_order_over_many_splits(spark, work_dir):
    _write_files(work_dir, [1500, 10, 0, 2300, 777])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = spark.read.parquet(work_dir)
        assert df.rdd.getNumPartitions() > 3
        got = with_row_index(df).select("index", "v").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # Values were written 0..n-1 in path order, so the brute-force position is the value.
    assert sorted((r["index"], r.v) for r in got) == [(i, i) for i in range(1500 + 10 + 2300 + 777)]


def test_row_index_after_filter_counts_only_kept_rows(spark, work_dir):
    _write_files(work_dir, [400, 300])
    df = spark.read.parquet(work_dir).where(F.col("v") % 3 == 0)
    got = sorted((r["index"], r.v) for r in with_row_index(df).collect())
    assert got == list(enumerate(v for v in range(700) if v % 3 == 0))


def test_row_index_on_csv_text(spark, work_dir):
    with open(os.path.join(work_dir, "a.csv"), "w") as f:
        f.write("k\n" + "".join(f"{i}\n" for i in range(50)))
    with open(os.path.join(work_dir, "b.csv"), "w") as f:
        f.write("k\n" + "".join(f"{i}\n" for i in range(50, 80)))
    df = spark.read.option("header", "true").csv(work_dir)
    got = sorted((r["index"], int(r.k)) for r in with_row_index(df).collect())
    assert got == [(i, i) for i in range(80)]


def test_widen_type_rules():
    assert widen_type(T.LongType(), T.DoubleType()) == T.DoubleType()
    assert widen_type(T.IntegerType(), T.LongType()) == T.LongType()
    assert widen_type(T.NullType(), T.StringType()) == T.StringType()
    with pytest.raises(TypeError):
        widen_type(T.StringType(), T.LongType(), "x")
    with pytest.raises(TypeError):
        widen_type(T.TimestampNTZType(), T.TimestampType(), "ts")


def test_union_widened_fills_missing_and_widens(spark):
    a = spark.createDataFrame([(1, 10)], "k long, v long")
    b = spark.createDataFrame([(2, 2.5, "x")], "k long, v double, note string")
    out = union_widened([a, b])
    assert dict(out.dtypes) == {"k": "bigint", "v": "double", "note": "string"}
    assert sorted(tuple(r) for r in out.collect()) == [(1, 10.0, None), (2, 2.5, "x")]


def test_null_tokens_exact_and_case_sensitive(spark):
    values = list(NULL_TOKENS) + ["NV", "na", " NA", "Unknown"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.t for r in df.select(null_if_token("t").alias("t")).collect()]
    assert got[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert got[len(NULL_TOKENS):] == ["NV", "na", " NA", "Unknown"]


def test_type_text_columns_parses_and_fails_on_bad_text(spark):
    # Made-up text rows for the test: spaces, leading zeros, 'T' separators and fractions.
    rows = [(" 007 ", "9.0", "2019-01-01T00:03:40.123456", " x "), ("NULL", "", " 2019-01-01 00:03:40 ", "NA")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    typed = type_text_columns(df, {"a": T.LongType(), "b": T.LongType(), "c": T.TimestampNTZType()})
    got = [tuple(r) for r in typed.collect()]
    assert got == [
        (7, 9, dt.datetime(2019, 1, 1, 0, 3, 40, 123456), " x "),
        (None, None, dt.datetime(2019, 1, 1, 0, 3, 40), None),
    ]
    bad_ts = spark.createDataFrame([("2019-13-45 99:00:00",)], "c string")
    with pytest.raises(PySparkException):
        type_text_columns(bad_ts, {"c": T.TimestampNTZType()}).collect()
    bad_num = spark.createDataFrame([("1.5",)], "a string")
    with pytest.raises(PySparkException):
        type_text_columns(bad_num, {"a": T.LongType()}).collect()


def test_lowercase_columns_refuses_collisions(spark):
    df = spark.createDataFrame([(1, "a")], "LocationID long, Zone string")
    assert lowercase_columns(df).columns == ["locationid", "zone"]
    clash = spark.createDataFrame([("a", "b")], "`Zone` string, `zone_x` string").toDF("Zone", "zone")
    with pytest.raises(ValueError):
        lowercase_columns(clash)


def test_file_period_parts(spark):
    df = spark.createDataFrame([("yellow_tripdata_2019-03.parquet",), ("odd.parquet",), (None,)], "f string")
    got = [tuple(r) for r in df.select(file_year("f"), file_month("f"), file_period("f")).collect()]
    assert got == [(2019, 3, dt.date(2019, 3, 1)), (None, None, None), (None, None, None)]


def test_route_label_with_and_without_unknown(spark):
    df = spark.createDataFrame([("A", None), (None, None)], "p string, d string")
    assert [r[0] for r in df.select(route_label("p", "d")).collect()] == ["A / ", " / "]
    assert [r[0] for r in df.select(route_label("p", "d", "Unknown")).collect()] == ["A / Unknown", "Unknown / Unknown"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_bounded_broadcast_checks_size(spark):
    small = spark.range(10)
    big = spark.range(1000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(spark.range(100).join(bounded_broadcast(small, 100), "id"))
        assert "BroadcastHashJoin" not in _plan(spark.range(100).join(bounded_broadcast(big, 100), "id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_filter_day_and_filter_equals(spark):
    rows = [(dt.datetime(2021, 1, 14, 0, 0), "A"), (dt.datetime(2021, 1, 14, 23, 59, 59), "a"),
            (dt.datetime(2021, 1, 15, 0, 0), "A"), (None, "A")]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, zone string")
    assert filter_day(df, "ts", "2021-01-14").count() == 2
    assert filter_equals(filter_day(df, "ts", "2021-01-14"), zone="A").count() == 1
    assert filter_equals(df).count() == 4


def test_filter_day_reaches_the_parquet_scan(spark, work_dir):
    path = os.path.join(work_dir, "t.parquet")
    spark.createDataFrame([(dt.datetime(2021, 1, 14, 1),)], "ts timestamp_ntz").write.parquet(path)
    plan = _plan(filter_day(spark.read.parquet(path), "ts", "2021-01-14"))
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan


def test_row_index_on_one_csv_file_split_across_tasks(spark, work_dir):
    path = os.path.join(work_dir, "big.csv")
    with open(path, "w") as f:
        f.write("k,pad\n" + "".join(f"{i},{'x' * 40}\n" for i in range(3000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = spark.read.option("header", "true").csv(path)
        assert df.rdd.getNumPartitions() > 5
        got = sorted((r["index"], int(r.k)) for r in with_row_index(df).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i, i) for i in range(3000)]


def test_row_index_without_broadcast_gives_the_same_positions(spark, work_dir):
    _write_files(work_dir, [300, 200])
    df = spark.read.parquet(work_dir)
    got = sorted((r["index"], r.v) for r in with_row_index(df, max_broadcast_bytes=0).collect())
    assert got == [(i, i) for i in range(500)]


def test_small_operators(spark):
    from farebox.operators import (
        avg_by, count_by, count_by_keys, count_rows, daily_max, lookup_join, max_value, normalize_nulls,
        order_by_metric, project, top_k,
    )

    facts = spark.createDataFrame(
        [(1, 10.0, dt.datetime(2021, 1, 1, 5)), (1, None, dt.datetime(2021, 1, 1, 9)), (2, float("nan"), None),
         (None, 4.0, dt.datetime(2021, 1, 2, 1)), (9, 1.0, dt.datetime(2021, 1, 2, 2))],
        "k long, x double, ts timestamp_ntz",
    )
    dim = spark.createDataFrame([(1, "one"), (2, "two"), (2, "deux")], "id long, name string")
    joined = lookup_join(facts, dim, "k", "id")
    assert joined.count() == 6  # a repeated dimension key multiplies rows, as a left join does
    assert joined.where("k = 9").first().name is None
    assert count_rows(facts.where("k > 100")).first()[0] == 0
    assert max_value(facts, "x").first()[0] == 10.0
    assert max_value(facts.where("k > 100"), "x").first()[0] is None
    assert {r.k: r["count"] for r in count_by(facts, "k").collect()} == {1: 2, 2: 1, None: 1, 9: 1}
    assert {r.k: r["count"] for r in count_by(facts, "k", "x").collect()}[1] == 1
    assert {r.k: r.avg for r in avg_by(facts.where("k = 1"), "k", "x").collect()} == {1: 10.0}
    keyed = count_by_keys(facts, day=F.to_date("ts"))
    assert {r.day: r["count"] for r in keyed.collect()} == {dt.date(2021, 1, 1): 2, dt.date(2021, 1, 2): 2, None: 1}
    assert {r.pickup_date: r["max"] for r in daily_max(facts, "ts", "x").collect()}[None] is None
    ordered = [r.k for r in order_by_metric(count_by(facts, "k"), "count", ["k"]).collect()]
    assert ordered[0] == 1
    assert [tuple(r) for r in top_k(count_by(facts, "k"), "count", ["k"], 2).collect()] == [(1, 2), (2, 1)]
    texts = spark.createDataFrame([("NA", "NA", 1)], "a string, b string, c long")
    assert tuple(normalize_nulls(texts, ["a"]).first()) == (None, "NA", 1)
    assert project(texts, "c", doubled=F.col("c") * 2).columns == ["c", "doubled"]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sizes=st.lists(st.integers(min_value=0, max_value=400), min_size=1, max_size=4),
       keep_every=st.integers(min_value=1, max_value=5))
def test_row_index_matches_brute_force_positions(spark, sizes, keep_every):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_files(folder, sizes)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = spark.read.parquet(folder).where(F.col("v") % keep_every == 0)
        got = sorted((r["index"], r.v) for r in with_row_index(df).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    kept = [v for v in range(sum(sizes)) if v % keep_every == 0]
    assert got == list(enumerate(kept))


def test_row_index_by_order_columns_spreads_a_hot_key(spark, work_dir):
    # Made-up keys for the test: a third of the rows share one key, the rest are distinct.
    rows = [(7, i) for i in range(300)] + [(k, 1000 + k) for k in range(100, 700)]
    path = os.path.join(work_dir, "keys.parquet")
    spark.createDataFrame(rows, "k long, seq long").repartition(5).write.parquet(path)
    df = spark.read.parquet(path)
    got = with_row_index(df, order_by=["k"]).collect()
    assert sorted(r["index"] for r in got) == list(range(900))
    by_index = [r.k for r in sorted(got, key=lambda r: r["index"])]
    assert by_index == sorted(r[0] for r in rows)
    hot = sorted(r["index"] for r in got if r.k == 7)
    assert hot == list(range(hot[0], hot[0] + 300))

"""Column expressions: month sequences, period formats, day ranges and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.functions import (
    concat_skip_nulls,
    day_of,
    day_range,
    file_period,
    format_period,
    label_unknown,
    month_range,
    period_start_ts,
    year_month_of,
)


def test_month_range_is_inclusive_and_crosses_years(spark):
    months = spark.range(1).select(F.explode(month_range("2019-11", "2020-02")).alias("m"))
    assert [r.m for r in months.collect()] == [dt.date(2019, 11, 1), dt.date(2019, 12, 1), dt.date(2020, 1, 1),
                                               dt.date(2020, 2, 1)]
    assert spark.range(1).select(F.size(month_range("2019-01", "2020-12"))).first()[0] == 24


def test_format_period_patterns(spark):
    df = spark.createDataFrame([(dt.date(2019, 3, 1),)], "p date")
    row = df.select(format_period("p", "yyyy-MM"), format_period("p", "yyyy_MM"), format_period("p", "yyyy")).first()
    assert tuple(row) == ("2019-03", "2019_03", "2019")


def test_day_range_is_half_open(spark):
    rows = [(dt.datetime(2021, 1, 15, 0, 0),), (dt.datetime(2021, 1, 15, 23, 59, 59, 999999),),
            (dt.datetime(2021, 1, 16, 0, 0),), (dt.datetime(2021, 1, 14, 23, 59, 59, 999999),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    assert df.where(day_range("ts", "2021-01-15")).count() == 2
    assert df.where(day_range("ts", dt.date(2021, 1, 16))).count() == 1


def test_day_and_month_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 12, 31, 23, 59, 59),), (None,)], "ts timestamp_ntz")
    year, month = year_month_of("ts")
    got = [tuple(r) for r in df.select(day_of("ts"), year, month).collect()]
    assert got == [(dt.date(2020, 12, 31), 2020, 12), (None, None, None)]
    assert dict(df.select(year.alias("y")).dtypes)["y"] == "bigint"


def test_period_start_and_labels(spark):
    df = spark.createDataFrame([("green_tripdata_2020-02.parquet", None, "A")], "f string, a string, b string")
    row = df.select(period_start_ts(file_period("f")).alias("s"), label_unknown("a").alias("u"),
                    concat_skip_nulls("b", F.lit(" / "), "a").alias("c")).first()
    assert (row.s, row.u, row.c) == (dt.datetime(2020, 2, 1), "Unknown", "A / ")

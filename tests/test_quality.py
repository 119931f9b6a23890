"""Feed and quality reports on small hand-made rows: month boundaries, repeats, missing values."""

from __future__ import annotations

import datetime as dt

from farebox.plans import feeds, quality

D = dt.datetime


def _yellow(spark, rows):
    return spark.createDataFrame(
        rows,
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, total_amount double, "
        "store_and_fwd_flag string, src_file string",
    )


def test_stray_rows_use_the_files_month_as_a_half_open_range(spark):
    f = "yellow_tripdata_2019-02.parquet"
    # Made-up pickups for the test around the edges of February 2019.
    rows = [
        (D(2019, 2, 1, 0, 0, 0), None, 1.0, "N", f),
        (D(2019, 2, 28, 23, 59, 59), None, 1.0, "N", f),
        (D(2019, 3, 1, 0, 0, 0), None, 1.0, "N", f),
        (D(2019, 1, 31, 23, 59, 59), None, 1.0, "N", f),
        (None, None, 1.0, "N", f),
    ]
    got = feeds.stray_rows_by_file({feeds.YELLOW: _yellow(spark, rows)}).collect()
    assert [(r.dataset, r.src_file, r.rows, r.stray_rows, r.earliest, r.latest) for r in got] == [
        ("yellow", f, 5, 3, D(2019, 1, 31, 23, 59, 59), D(2019, 3, 1))
    ]


def test_repeats_treat_nulls_and_nan_as_equal_and_stay_within_a_file(spark):
    a, b = "yellow_tripdata_2019-01.parquet", "yellow_tripdata_2019-02.parquet"
    ts = D(2019, 1, 5, 8)
    rows = [
        (ts, None, float("nan"), None, a),
        (ts, None, float("nan"), None, a),
        (ts, None, float("nan"), None, b),
        (ts, None, 2.0, "N", a),
    ]
    got = {r.src_file: (r.rows, r.distinct_rows, r.repeats) for r in quality.duplicate_rows_by_file(_yellow(spark, rows)).collect()}
    assert got == {a: (3, 2, 1), b: (1, 1, 0)}


def test_null_profile_counts_nan_in_double_columns_only(spark):
    f = "yellow_tripdata_2019-01.parquet"
    rows = [(D(2019, 1, 5), None, float("nan"), "NaN", f), (D(2019, 1, 6), D(2019, 1, 6), 3.0, None, f)]
    got = {r.column_name: (r.rows, r.null_count) for r in quality.null_profile(_yellow(spark, rows)).collect()}
    assert got == {
        "tpep_pickup_datetime": (2, 0),
        "tpep_dropoff_datetime": (2, 1),
        "total_amount": (2, 1),
        "store_and_fwd_flag": (2, 1),
    }


def test_trip_duration_buckets_edges(spark):
    f = "yellow_tripdata_2019-01.parquet"
    start = D(2019, 1, 5, 8)
    # Made-up trips for the test at the bucket edges, plus missing and negative durations.
    rows = [
        (start, start + dt.timedelta(minutes=10) - dt.timedelta(microseconds=1), 1.0, "N", f),
        (start, start + dt.timedelta(minutes=10), 1.0, "N", f),
        (start, start + dt.timedelta(days=1), 1.0, "N", f),
        (start, start - dt.timedelta(seconds=1), 1.0, "N", f),
        (start, None, 1.0, "N", f),
    ]
    got = {r.duration_bucket: r.trip_count for r in quality.trip_duration_profile(_yellow(spark, rows)).collect()}
    assert got == {"0-10": 1, "10-30": 1, "1440+": 1, "negative": 1, "missing": 1}


def test_feed_coverage_marks_missing_and_unexpected_months(spark):
    rows = [(D(2019, 1, 5), None, 1.0, "N", "yellow_tripdata_2019-01.parquet"),
            (D(2021, 1, 5), None, 1.0, "N", "yellow_tripdata_2021-01.parquet")]
    got = {(r.period, r.expected, r.rows) for r in
           feeds.feed_coverage(spark, {feeds.YELLOW: _yellow(spark, rows)}, "2019-01", "2019-02").collect()}
    assert got == {(dt.date(2019, 1, 1), True, 1), (dt.date(2019, 2, 1), True, 0), (dt.date(2021, 1, 1), False, 1)}

"""Reports on a few trips written for the tests, with every expected row stated."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.plans import feeds, quality, trips
from farebox.plans.feeds import FHV, GREEN, YELLOW
from farebox.plans.reconcile import reconcile_load
from farebox.plans.revenue import AMOUNTS, monthly_zone_revenue
from farebox.plans.travel_times import route_travel_times

D = dt.date
AT = lambda text: dt.datetime.fromisoformat(text)
NAN = float("nan")


def cab(spark, spec, rows):
    """Trips of a cab feed from (pickup, drop-off, from, to, miles, payment, tip, total, file)."""
    zero = [f"0D AS {c}" for c in AMOUNTS if c not in ("tip_amount", "total_amount")]
    frame = spark.createDataFrame(
        [(AT(r[0]), r[1] and AT(r[1]), *r[2:]) for r in rows],
        f"{spec.pickup} timestamp_ntz, {spec.dropoff} timestamp_ntz, PULocationID long, DOLocationID long, trip_distance double, "
        "payment_type long, tip_amount double, total_amount double, src_file string")
    return frame.selectExpr("*", *zero, "if(PULocationID = 1, 2D, NULL) AS passenger_count")


@pytest.fixture(scope="module")
def tables(spark):
    y1, y2 = "yellow_tripdata_2021-01.parquet", "yellow_tripdata_2021-02.parquet"
    yellow = cab(spark, YELLOW, [
        ("2021-01-01 10:00:00", "2021-01-01 10:30:00", 1, 2, 10.0, 1, 2.0, 20.0, y1),
        ("2021-01-01 11:00:00", "2021-01-01 11:30:00", 1, 2, NAN, 1, 0.0, 10.0, y1),
        ("2021-01-31 23:00:00", None, 1, 2, 5.0, 2, NAN, -4.0, y2),
        ("2021-02-01 10:00:00", "2021-02-01 09:00:00", 2, None, 5.0, None, 1.0, 8.0, y2),
    ])
    green = cab(spark, GREEN, [("2021-01-02 10:00:00", "2021-01-02 11:00:00", 1, 2, 7.0, 1, 1.0, 9.0, "green_tripdata_2021-01.parquet")])
    fhv = spark.createDataFrame(
        [("B1", AT("2021-01-05 00:00:00"), AT("2021-01-05 00:10:00"), 1.0, 2.0, "f1"), ("B1", AT("2021-01-06 00:00:00"), None, None, None, "f1"),
         ("B2", AT("2021-01-06 00:00:00"), None, 1.0, 2.0, "f1"), ("B2", AT("2021-02-06 00:00:00"), None, 1.0, 2.0, "f1")],
        "dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, PUlocationID double, DOlocationID double, src_file string")
    zones = spark.createDataFrame([(1, "East", "Old Mill", "s"), (2, "West", "NA", "s")], "LocationID long, Borough string, Zone string, service_zone string")
    return {"yellow": yellow, "green": green, "fhv": fhv, "zones": zones}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_daily_counts(tables):
    assert rows(trips.daily_counts(tables["yellow"])) == [(D(2021, 1, 1), 2), (D(2021, 1, 31), 1), (D(2021, 2, 1), 1)]


def test_union_keeps_every_trip_under_common_names(tables):
    got = feeds.union_trip_feeds({YELLOW: tables["yellow"], FHV: tables["fhv"]})
    assert got.count() == 8
    assert rows(got.where("dataset = 'fhv' and dropoff_ts is not null")) == [
        ("fhv", AT("2021-01-05 00:00:00"), AT("2021-01-05 00:10:00"), 1, 2, None, None, "f1")]


def test_monthly_counts_by_dataset(tables):
    got = feeds.monthly_counts_by_dataset({YELLOW: tables["yellow"], GREEN: tables["green"], FHV: tables["fhv"]})
    assert rows(got) == [("fhv", 2021, 1, 3), ("fhv", 2021, 2, 1), ("green", 2021, 1, 1), ("yellow", 2021, 1, 3), ("yellow", 2021, 2, 1)]


def test_stray_rows_and_coverage(tables, spark):
    got = {r.src_file: (r.rows, r.stray_rows) for r in feeds.stray_rows_by_file({YELLOW: tables["yellow"]}).collect()}
    assert got == {"yellow_tripdata_2021-01.parquet": (2, 0), "yellow_tripdata_2021-02.parquet": (2, 1)}
    assert rows(feeds.feed_coverage(spark, {YELLOW: tables["yellow"]}, "2020-12", "2021-01")) == [
        ("yellow", D(2020, 12, 1), True, 0), ("yellow", D(2021, 1, 1), True, 2), ("yellow", D(2021, 2, 1), False, 2)]


def test_faulty_dropoffs_and_negative_amounts(tables):
    assert rows(quality.dropoff_before_pickup_by_file({YELLOW: tables["yellow"]})) == [
        ("yellow", "yellow_tripdata_2021-01.parquet", 2, 0, 0), ("yellow", "yellow_tripdata_2021-02.parquet", 2, 1, 1)]
    got = {r.src_file: (r.negative_rows, r.negative_total) for r in quality.negative_amounts_by_file({YELLOW: tables["yellow"]}).collect()}
    assert got["yellow_tripdata_2021-02.parquet"] == (1, -4.0) and got["yellow_tripdata_2021-01.parquet"][0] == 0


def test_tips_and_bases(tables):
    assert rows(trips.tips_by_payment_type(tables["yellow"])) == [(1, 2, 1, 1.0), (2, 1, 0, None), (None, 1, 1, 1.0)]
    assert rows(feeds.base_activity_by_month(tables["fhv"])) == [("B1", 2021, 1, 2, 2 / 3), ("B2", 2021, 1, 1, 1 / 3), ("B2", 2021, 2, 1, 1.0)]


def test_speed_leaves_unknown_distances_out(tables):
    assert rows(trips.zone_pair_speed(tables["yellow"], tables["zones"])) == [("East", "West", 1, 10.0, 0.5, 20.0)]


def test_monthly_zone_revenue(tables):
    got = {(r.dataset, r.month, r.location_id): r for r in monthly_zone_revenue({YELLOW: tables["yellow"], GREEN: tables["green"]}, tables["zones"]).collect()}
    assert set(got) == {("yellow", D(2021, 1, 1), 1), ("yellow", D(2021, 2, 1), 2), ("green", D(2021, 1, 1), 1)}
    r = got["yellow", D(2021, 1, 1), 1]
    assert (r.zone, r.borough, r.trips, r.tip_amount, r.total_amount, r.avg_passengers, r.avg_miles) == ("Old Mill", "East", 3, 2.0, 26.0, 2.0, 7.5)
    assert got["yellow", D(2021, 2, 1), 2].zone is None and got["yellow", D(2021, 2, 1), 2].avg_passengers is None


def test_route_travel_times_are_exact_and_occur(spark):
    start = AT("2021-01-01 00:00:00")
    data = [(start, start + dt.timedelta(seconds=s), 1, None) for s in range(10, 0, -1)] + [(start, start - dt.timedelta(seconds=1), 1, 2), (start, None, 1, 2)]
    df = spark.createDataFrame(data, "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pu_location_id long, do_location_id long")
    assert rows(route_travel_times(df)) == [(1, None, 10, 5.0, 9.0)]


def test_reconcile_counts_lost_changed_and_doubled_rows(spark):
    schema = "src_file string, x double"
    source = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", NAN), ("b", None), ("c", 5.0)], schema)
    target = spark.createDataFrame([("a", 1.0), ("a", NAN), ("b", 0.0), ("d", 7.0), ("c", 5.0), ("c", 5.0)], schema)
    assert rows(reconcile_load(source, target)) == [("a", 3, 2, 1, 0), ("b", 1, 1, 1, 1), ("c", 1, 2, 0, 1), ("d", 0, 1, 0, 1)]
    assert rows(reconcile_load(source, source)) == [("a", 3, 3, 0, 0), ("b", 1, 1, 0, 0), ("c", 1, 1, 0, 0)]
    with pytest.raises(ValueError, match="target lacks .*x"):
        reconcile_load(source, target.drop("x"))

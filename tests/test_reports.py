"""Trip reports on small hand-made rows (edge cases) and against their DuckDB SQL on the tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import data_dir, duck_for, rows_of, sql_rows

from farebox import jobs
from farebox.plans import feeds, quality, trips

D = dt.datetime

# Made-up zones for the tests: id 4 has a name that reads as missing, ids 2 and 5 share a name.
EDGE_ZONES = [
    (1, "Midtown", "Central Park", "Yellow Zone"),
    (2, "Midtown", "Upper East Side South", "Yellow Zone"),
    (3, "Downtown", "Alphabet City", "Yellow Zone"),
    (4, "Unknown", "NA", None),
    (5, "Midtown", "Upper East Side South", "Yellow Zone"),
]

# Made-up trips for the tests: a midnight pickup, a null total, an unknown zone id (99),
# tied largest tips, a stray December pickup and a row with no pickup at all.
EDGE_TRIPS = [
    (0, D(2021, 1, 14, 0, 0, 0), D(2021, 1, 14, 0, 10), 1, 2, 1.0, 10.0),
    (1, D(2021, 1, 14, 23, 59, 59), D(2021, 1, 15, 0, 9), 1, 5, 2.0, 20.0),
    (2, D(2021, 1, 14, 12, 0), D(2021, 1, 14, 12, 10), 1, 2, None, None),
    (3, D(2021, 1, 14, 13, 0), D(2021, 1, 14, 13, 10), 1, 4, 0.0, 8.0),
    (4, D(2021, 1, 14, 14, 0), D(2021, 1, 14, 14, 10), 1, 99, 0.0, 12.0),
    (5, D(2021, 1, 15, 0, 0, 0), D(2021, 1, 15, 0, 40), 3, 4, 50.0, 300.0),
    (6, D(2021, 1, 20, 8, 0), D(2021, 1, 20, 8, 10), 99, 1, 50.0, -5.0),
    (7, D(2020, 12, 31, 23, 59, 59), D(2021, 1, 1, 0, 10), 2, 3, 3.0, None),
    (8, None, None, None, None, 0.0, 7.0),
]
TRIP_SCHEMA = (
    "trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "PULocationID long, DOLocationID long, tip_amount double, total_amount double"
)


@pytest.fixture(scope="module")
def edge(spark):
    t = spark.createDataFrame(EDGE_TRIPS, TRIP_SCHEMA)
    z = spark.createDataFrame(EDGE_ZONES, "LocationID long, Borough string, Zone string, service_zone string")
    return t, z


def test_trips_on_day_counts_midnight_and_ignores_dropoff(edge):
    t, _ = edge
    assert trips.trips_on_day(t, "2021-01-15").collect()[0].trip_count == 1
    assert trips.trips_on_day(t, "1999-01-01").collect()[0].trip_count == 0


def test_largest_tip_trips_keeps_every_tie(edge):
    t, _ = edge
    assert sorted(r.trip_id for r in trips.largest_tip_trips(t).collect()) == [5, 6]


def test_largest_tip_reads_nan_as_missing(spark):
    t = spark.createDataFrame([(1, float("nan")), (2, 3.0), (3, None)], "trip_id long, tip_amount double")
    assert [r.trip_id for r in trips.largest_tip_trips(t).collect()] == [2]
    empty = spark.createDataFrame([(1, None)], "trip_id long, tip_amount double")
    assert trips.largest_tip_trips(empty).count() == 0


def test_popular_destinations_merges_shared_and_missing_names(edge):
    t, z = edge
    got = [tuple(r) for r in trips.popular_destinations(t, z, "Central Park", "2021-01-14").collect()]
    assert got == [("Upper East Side South", 3), (None, 2)]
    assert trips.popular_destinations(t, z, "central park", "2021-01-14").count() == 0


def test_top_destination_breaks_ties_by_name_and_null_loses(spark):
    zones = spark.createDataFrame(
        [(1, "X", "Origin", "z"), (2, "X", "B", "z"), (3, "X", "A", "z")],
        "LocationID long, Borough string, Zone string, service_zone string",
    )
    day = D(2021, 1, 14, 9)
    t = spark.createDataFrame(
        [(day, day, 1, 2, 0.0, 1.0), (day, day, 1, 3, 0.0, 1.0), (day, day, 1, 77, 0.0, 1.0)],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID long, "
        "DOLocationID long, tip_amount double, total_amount double",
    )
    assert [tuple(r) for r in trips.top_destination(t, zones, "Origin", "2021-01-14").collect()] == [("A", 1)]
    assert trips.top_destination(t, zones, "Nowhere", "2021-01-14").count() == 0


def test_priciest_routes_labels_and_order(edge):
    t, z = edge
    got = [tuple(r) for r in trips.priciest_routes(t, z).collect()]
    assert got == [
        ("Upper East Side South / Alphabet City", None),
        ("Alphabet City / ", 300.0),
        ("Central Park / Upper East Side South", 15.0),
        ("Central Park / ", 10.0),
        (" / ", 7.0),
        (" / Central Park", -5.0),
    ]


def test_top_route_labeled_shows_unknown_and_skips_null_means(edge):
    t, z = edge
    assert [tuple(r) for r in trips.top_route_labeled(t, z).collect()] == [("Alphabet City / Unknown", 300.0)]


def test_top_route_labeled_is_empty_when_every_mean_is_null(edge):
    t, z = edge
    assert trips.top_route_labeled(t.where("total_amount IS NULL"), z).count() == 0


def test_route_fares_counts(edge):
    t, z = edge
    got = {r.from_to: (r.trips, r.fared, r.avg_fare) for r in trips.route_fares(t, z).collect()}
    assert got["Central Park / Upper East Side South"] == (3, 2, 15.0)
    assert got["Upper East Side South / Alphabet City"] == (1, 0, None)
    assert got["Unknown / Unknown"] == (1, 1, 7.0)


def test_monthly_counts_keeps_stray_and_null_months(edge):
    t, _ = edge
    got = sorted((tuple(r) for r in trips.monthly_counts(t).collect()), key=str)
    assert got == sorted([(2020, 12, 1), (2021, 1, 7), (None, None, 1)], key=str)


def test_daily_max_tip_and_largest_tip_day(edge):
    t, _ = edge
    got = {r.pickup_date: r.max_tip for r in trips.daily_max_tip(t).collect()}
    assert got == {
        dt.date(2020, 12, 31): 3.0,
        dt.date(2021, 1, 14): 2.0,
        dt.date(2021, 1, 15): 50.0,
        dt.date(2021, 1, 20): 50.0,
        None: 0.0,
    }
    days = sorted(r.pickup_date for r in trips.largest_tip_day(t).collect())
    assert days == [dt.date(2021, 1, 15), dt.date(2021, 1, 20)]


def test_destination_counts_contains_popular_destinations(edge):
    t, z = edge
    counts = trips.destination_counts(t, z)
    one = counts.where("pickup_zone = 'Central Park' AND pickup_date = DATE'2021-01-14'")
    assert rows_of(one.select("dropoff_zone", "trip_count")) == rows_of(
        trips.popular_destinations(t, z, "Central Park", "2021-01-14")
    )
    assert counts.agg({"trip_count": "sum"}).first()[0] == len(EDGE_TRIPS)


def test_trips_by_hour_uses_iso_weekdays(edge):
    t, _ = edge
    got = {(r.weekday, r.hour): r.trip_count for r in trips.trips_by_hour(t).collect()}
    # 2021-01-14 was a Thursday (4), 2021-01-15 a Friday, 2020-12-31 a Thursday.
    assert got[(4, 0)] == 1 and got[(5, 0)] == 1 and got[(4, 23)] == 2 and got[(None, None)] == 1


def test_unmatched_zone_ids_and_collisions(edge):
    t, z = edge
    got = sorted((tuple(r) for r in quality.unmatched_zone_ids(t, z).collect()), key=str)
    assert got == sorted([("pickup", 99, 1), ("pickup", None, 1), ("dropoff", 99, 1), ("dropoff", None, 1)], key=str)
    col = [tuple(r) for r in quality.zone_name_collisions(z).collect()]
    assert col == [("Upper East Side South", [2, 5], 2)]


REPORTS = {
    "trips_on_day": trips.TRIPS_ON_DAY_SQL,
    "daily_counts": trips.DAILY_COUNTS_SQL,
    "monthly_counts": trips.MONTHLY_COUNTS_SQL,
    "largest_tip_trips": trips.LARGEST_TIP_TRIPS_SQL,
    "daily_max_tip": trips.DAILY_MAX_TIP_SQL,
    "largest_tip_day": trips.LARGEST_TIP_DAY_SQL,
    "destination_counts": trips.DESTINATION_COUNTS_SQL,
    "union_trip_feeds": feeds.UNION_TRIP_FEEDS_SQL,
    "monthly_counts_by_dataset": feeds.MONTHLY_COUNTS_BY_DATASET_SQL,
    "stray_rows_by_file": feeds.STRAY_ROWS_BY_FILE_SQL,
    "feed_coverage": feeds.FEED_COVERAGE_SQL,
    "duplicate_rows_by_file": quality.DUPLICATE_ROWS_BY_FILE_SQL,
    "null_profile": quality.NULL_PROFILE_SQL,
    "unmatched_zone_ids": quality.UNMATCHED_ZONE_IDS_SQL,
    "zone_name_collisions": quality.ZONE_NAME_COLLISIONS_SQL,
    "trips_by_hour": trips.TRIPS_BY_HOUR_SQL,
    "dropoff_before_pickup_by_file": quality.DROPOFF_BEFORE_PICKUP_BY_FILE_SQL,
    "negative_amounts_by_file": quality.NEGATIVE_AMOUNTS_BY_FILE_SQL,
    "tips_by_payment_type": trips.TIPS_BY_PAYMENT_TYPE_SQL,
    "base_activity_by_month": feeds.BASE_ACTIVITY_BY_MONTH_SQL,
    "trip_duration_profile": quality.TRIP_DURATION_PROFILE_SQL,
    "zone_pair_speed": trips.ZONE_PAIR_SPEED_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, folder, name):
    tables = data_dir(folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    got = rows_of(getattr(jobs, name)(spark, tables))
    assert got == sql_rows(duck_for(tables), REPORTS[name])


def test_jobs_runner_writes_a_report(spark, work_dir):
    from farebox import jobs as runner

    assert "priciest_routes" in runner.JOB_NAMES and "main" not in runner.JOB_NAMES
    out = os.path.join(work_dir, "routes")
    runner.main(["trips_on_day", data_dir("sf0.01"), "--out", out])
    assert spark.read.parquet(out).columns == ["trip_count"]

"""Every job as ``job(spark, tables_dir, ...)``.

``tables_dir`` is a folder of Parquet tables (``yellow_trips.parquet``,
``green_trips.parquet``, ``fhv_trips.parquet``, ``yellow_trips_text.parquet``,
``taxi_zones.parquet``). Report jobs return a lazy DataFrame. Load jobs write, then
return what they read back from the target; when no target is given they write under
the session's shared work folder (see :mod:`farebox.session`).
"""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import demand as _demand
from farebox.plans import drift as _drift
from farebox.plans import feeds as _feeds
from farebox.plans import lake as _lake
from farebox.plans import loads as _loads
from farebox.plans import quality as _quality
from farebox.plans import revenue as _revenue
from farebox.plans import tips as _tips
from farebox.plans import travel_times as _travel_times
from farebox.plans import trips as _trips
from farebox.plans import warehouse as _warehouse
from farebox.session import new_table_name, new_work_path
from farebox.sinks.files import parquet_to_csv as _parquet_to_csv
from farebox.sinks.tables import CatalogTable, LakePath, create_empty_table, read_target
from farebox.sources.csv import scan_csv
from farebox.sources.tables import read_table


def _yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "yellow_trips")


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_zones")


def _all_feeds(spark: SparkSession, tables_dir: str) -> dict:
    return {spec: read_table(spark, tables_dir, spec.table) for spec in _feeds.FEEDS}


def _cabs(spark: SparkSession, tables_dir: str) -> dict:
    return {spec: df for spec, df in _all_feeds(spark, tables_dir).items() if spec.total}


# ---------------------------------------------------------------- trip reports


def trips_on_day(spark: SparkSession, tables_dir: str, day: str = _trips.DEFAULT_DAY) -> DataFrame:
    return _trips.trips_on_day(_yellow(spark, tables_dir), day)


def largest_tip_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trips.largest_tip_trips(_yellow(spark, tables_dir))


def popular_destinations(
    spark: SparkSession,
    tables_dir: str,
    origin: str = _trips.DEFAULT_ORIGIN,
    day: str = _trips.DEFAULT_ORIGIN_DAY,
) -> DataFrame:
    return _trips.popular_destinations(_yellow(spark, tables_dir), _zones(spark, tables_dir), origin, day)


def top_destination(
    spark: SparkSession,
    tables_dir: str,
    origin: str = _trips.DEFAULT_ORIGIN,
    day: str = _trips.DEFAULT_ORIGIN_DAY,
) -> DataFrame:
    return _trips.top_destination(_yellow(spark, tables_dir), _zones(spark, tables_dir), origin, day)


def priciest_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trips.priciest_routes(_yellow(spark, tables_dir), _zones(spark, tables_dir))


def route_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trips.route_fares(_yellow(spark, tables_dir), _zones(spark, tables_dir))


def top_route_labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trips.top_route_labeled(_yellow(spark, tables_dir), _zones(spark, tables_dir))


def monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trips.monthly_counts(_yellow(spark, tables_dir))


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trips.daily_counts(_yellow(spark, tables_dir))


def daily_max_tip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trips.daily_max_tip(_yellow(spark, tables_dir))


def largest_tip_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trips.largest_tip_day(_yellow(spark, tables_dir))


def destination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trips.destination_counts(_yellow(spark, tables_dir), _zones(spark, tables_dir))


def trips_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trips.trips_by_hour(_yellow(spark, tables_dir))


def zone_pair_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trips.zone_pair_speed(_yellow(spark, tables_dir), _zones(spark, tables_dir))


def tips_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trips.tips_by_payment_type(_yellow(spark, tables_dir))


def predict_tips(spark: SparkSession, tables_dir: str, day: str = _tips.DEFAULT_DAY) -> DataFrame:
    return _tips.predict_tips(_yellow(spark, tables_dir), day).select(
        "tpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "fare_amount", "tip_amount", "predicted_tip")


# ---------------------------------------------------------------- feeds and quality


def union_trip_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feeds.union_trip_feeds(_all_feeds(spark, tables_dir))


def monthly_counts_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feeds.monthly_counts_by_dataset(_all_feeds(spark, tables_dir))


def stray_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feeds.stray_rows_by_file(_all_feeds(spark, tables_dir))


def feed_coverage(
    spark: SparkSession,
    tables_dir: str,
    start: str = _feeds.DEFAULT_START,
    end: str = _feeds.DEFAULT_END,
) -> DataFrame:
    return _feeds.feed_coverage(spark, _all_feeds(spark, tables_dir), start, end)


def feed_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _drift.feed_drift(_all_feeds(spark, tables_dir))


def trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _demand.trips_under_way(_cabs(spark, tables_dir))


def forecast_demand(spark: SparkSession, tables_dir: str, day: str = _demand.DEFAULT_FORECAST_DAY) -> DataFrame:
    return _demand.forecast_demand(_cabs(spark, tables_dir), _zones(spark, tables_dir), day)


def base_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feeds.base_activity_by_month(read_table(spark, tables_dir, _feeds.FHV.table))


def dropoff_before_pickup_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality.dropoff_before_pickup_by_file(_all_feeds(spark, tables_dir))


def negative_amounts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality.negative_amounts_by_file(_all_feeds(spark, tables_dir))


def monthly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _revenue.monthly_zone_revenue(_cabs(spark, tables_dir), _zones(spark, tables_dir))


def route_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _travel_times.route_travel_times(_feeds.union_trip_feeds(_all_feeds(spark, tables_dir)))


def trip_duration_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality.trip_duration_profile(_yellow(spark, tables_dir))


def duplicate_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality.duplicate_rows_by_file(_yellow(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality.null_profile(_yellow(spark, tables_dir))


def unmatched_zone_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality.unmatched_zone_ids(_yellow(spark, tables_dir), _zones(spark, tables_dir))


def zone_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality.zone_name_collisions(_zones(spark, tables_dir))


# ---------------------------------------------------------------- loads
#
# Without an explicit target these jobs write under a fresh folder of the session's
# shared checkpoint folder (and unique catalog names), then return the read-back.


YELLOW_COLUMNS = _quality.YELLOW_COLUMNS


def load_trips(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Full refresh of a trip table from the yellow trip Parquet files, with a gapless ``index``."""
    target = target or CatalogTable(new_table_name("yellow_taxi_trips"), new_work_path(spark, "yellow_taxi_trips"))
    return _loads.load_trips(spark, f"{tables_dir.rstrip('/')}/yellow_trips.parquet", target)


def append_trips(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Creates an empty trip table, appends every monthly file, then the first file once more."""
    feed = _yellow(spark, tables_dir)
    target = target or CatalogTable(new_table_name("yellow_trips_appended"), new_work_path(spark, "appended"))
    create_empty_table(feed, target)
    _loads.append_trips(feed, target)
    first = feed.agg(F.min("src_file")).first()[0]
    _loads.append_trips(feed.where(F.col("src_file") == F.lit(first)), target)
    return read_target(spark, target)


def load_month(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Loads every source month of the yellow feed one at a time into a partitioned table,
    then reloads the first month; the table read back holds each month exactly once."""
    feed = _yellow(spark, tables_dir)
    target = target or LakePath(new_work_path(spark, "yellow_by_month"))
    periods = _loads.month_periods(feed)
    for period in periods:
        _loads.load_month(feed, target, period)
    if periods:
        _loads.load_month(feed, target, periods[0])
    return read_target(spark, target).select(*YELLOW_COLUMNS, "src_year", "src_month")


def load_month_tables(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """One table ``yellow_taxi_yyyy_MM`` per source month; ``(table_name, rows)``."""
    if database is None:
        database = new_table_name("farebox_months")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{new_work_path(spark, database)}'")
    return _loads.load_month_tables(_yellow(spark, tables_dir), database)


def curate_trips(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Writes the curated trip table (dates, periods, zone names and boroughs) and reads it back."""
    target = target or LakePath(new_work_path(spark, "curated_trips"))
    _loads.curate_trips(_yellow(spark, tables_dir), _zones(spark, tables_dir), target)
    return read_target(spark, target).select(
        *YELLOW_COLUMNS, "pickup_date", "src_year", "src_month",
        "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough",
    )


def build_trip_warehouse(spark: SparkSession, tables_dir: str, warehouse=None, quarantine=None) -> DataFrame:
    """Writes the checked trips of both cab feeds and the faulty ones to their tables, and reads both back together."""
    targets = [target or CatalogTable(new_table_name(name), new_work_path(spark, name))
               for target, name in ((warehouse, "trip_warehouse"), (quarantine, "trip_quarantine"))]
    green = read_table(spark, tables_dir, _feeds.GREEN.table)
    _warehouse.build_trip_warehouse(_yellow(spark, tables_dir), green, _zones(spark, tables_dir), *targets)
    return read_target(spark, targets[0]).unionByName(read_target(spark, targets[1]))


def parquet_to_csv(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Rewrites the yellow trip Parquet as CSV and reads it back with the source schema."""
    src = f"{tables_dir.rstrip('/')}/yellow_trips.parquet"
    dst = dst or new_work_path(spark, "yellow_trips_csv")
    _parquet_to_csv(spark, src, dst)
    return scan_csv(spark, dst, schema=spark.read.parquet(src).schema, multiline=True, null_text="\x00")


def publish_external(spark: SparkSession, tables_dir: str, lake_root: str | None = None,
                     table: str | None = None) -> DataFrame:
    """Lands the yellow feed in the lake and reads it back through an external table."""
    lake_root = lake_root or new_work_path(spark, "lake")
    table = table or _lake.DEFAULT_EXTERNAL_TABLE
    return _lake.publish_external(spark, _yellow(spark, tables_dir), lake_root, table, rebalance=True).select(
        *YELLOW_COLUMNS, "src_year", "src_month"
    )


JOB_NAMES = sorted(
    name for name, value in list(globals().items())
    if inspect.isfunction(value) and value.__module__ == __name__ and not name.startswith("_")
)


def main(argv: list[str] | None = None) -> None:
    """``python -m farebox.jobs <job> <tables_dir> [--out <folder>] [--show N]``.

    Runs one job over a folder of tables and writes its result as Parquet to ``--out``,
    or prints its first rows.
    """
    import argparse

    parser = argparse.ArgumentParser(description="Run one farebox job over a folder of Parquet tables.")
    parser.add_argument("job", choices=JOB_NAMES)
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"farebox-{args.job}").getOrCreate()
    result = globals()[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

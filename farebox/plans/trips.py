"""Trip reports over the yellow-cab feed and the zone lookup.

Each report is one lazy Spark plan. Reports keyed by zone names first aggregate on the
integer zone ids (partial aggregates per task, a small shuffle of distinct id
combinations), then name the few remaining rows through the broadcast lookup and merge
ids that share a name. The trip rows themselves are never joined or shuffled whole.

Each report has a reference query in DuckDB SQL over the views ``yellow_trips`` and
``taxi_zones``; the tests compare the two.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.dates import day_of, year_month_of
from farebox.functions.text import route_label
from farebox.operators.aggregates import order_by_metric, top_k
from farebox.operators.filters import filter_day
from farebox.operators.joins import is_small, nan_as_null, rows_at_max
from farebox.plans.zones import MAX_ZONE_ROWS, ZONE_NAMES_SQL, enrich_zones, zone_names

PICKUP = "tpep_pickup_datetime"
TIP = "tip_amount"
TOTAL = "total_amount"
PU = "PULocationID"
DO = "DOLocationID"

DEFAULT_DAY = "2021-01-15"
DEFAULT_ORIGIN = "Harbor Field Airport"
DEFAULT_ORIGIN_DAY = "2021-01-14"


# ---------------------------------------------------------------- counts by time


def _on_pickup_day(trips: DataFrame, ts: str, day: str | _dt.date) -> DataFrame:
    """Rows of one day; curated trips also carry the day of the pickup, which skips more data."""
    return filter_day(trips, ts, day, "pickup_date" if ts == PICKUP and "pickup_date" in trips.columns else None)


def trips_on_day(trips: DataFrame, day: str | _dt.date = DEFAULT_DAY, ts: str = PICKUP) -> DataFrame:
    """``trip_count``: trips whose pickup lies in ``[day 00:00, day+1 00:00)``; one row, 0 if none."""
    return _on_pickup_day(trips, ts, day).agg(F.count(F.lit(1)).alias("trip_count"))


TRIPS_ON_DAY_SQL = f"""
SELECT count(*) AS trip_count FROM yellow_trips
WHERE CAST({PICKUP} AS DATE) = DATE '{DEFAULT_DAY}'
"""


def daily_counts(trips: DataFrame, ts: str = PICKUP) -> DataFrame:
    """``(pickup_date, trip_count)`` for every pickup day; null pickups form one null-date row."""
    return trips.groupBy(day_of(ts).alias("pickup_date")).agg(F.count(F.lit(1)).alias("trip_count"))


DAILY_COUNTS_SQL = f"""
SELECT CAST({PICKUP} AS DATE) AS pickup_date, count(*) AS trip_count
FROM yellow_trips GROUP BY 1
"""


def monthly_counts(trips: DataFrame, ts: str = PICKUP) -> DataFrame:
    """``(year_num, year_month, record_count)`` per pickup year and month (month is 1-12)."""
    year, month = year_month_of(ts)
    return trips.groupBy(year.alias("year_num"), month.alias("year_month")).agg(
        F.count(F.lit(1)).alias("record_count")
    )


MONTHLY_COUNTS_SQL = f"""
SELECT extract(year FROM {PICKUP}) AS year_num, extract(month FROM {PICKUP}) AS year_month,
       count(*) AS record_count
FROM yellow_trips GROUP BY 1, 2
"""


def trips_by_hour(trips: DataFrame, ts: str = PICKUP) -> DataFrame:
    """``(weekday, hour, trip_count)``: trips per ISO weekday (1 Monday .. 7 Sunday) and pickup
    hour (0-23), where demand peaks. Null pickups form one row with both null."""
    when = F.col(ts)
    return trips.groupBy(
        (F.weekday(when) + 1).cast("bigint").alias("weekday"),
        F.hour(when).cast("bigint").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("trip_count"))


TRIPS_BY_HOUR_SQL = f"""
SELECT isodow({PICKUP}) AS weekday, extract(hour FROM {PICKUP}) AS hour, count(*) AS trip_count
FROM yellow_trips GROUP BY 1, 2
"""


# ---------------------------------------------------------------- tips


def largest_tip_trips(trips: DataFrame, tip: str = TIP) -> DataFrame:
    """Whole rows of every trip whose tip equals the table's largest (NaN read as missing)."""
    return rows_at_max(trips, tip)


LARGEST_TIP_TRIPS_SQL = f"""
SELECT * FROM yellow_trips
WHERE {TIP} = (SELECT max(CASE WHEN isnan({TIP}) THEN NULL ELSE {TIP} END) FROM yellow_trips)
"""


def daily_max_tip(trips: DataFrame, ts: str = PICKUP, tip: str = TIP) -> DataFrame:
    """``(pickup_date, max_tip)``: the largest non-missing tip of each pickup day."""
    return trips.groupBy(day_of(ts).alias("pickup_date")).agg(F.max(nan_as_null(F.col(tip))).alias("max_tip"))


DAILY_MAX_TIP_SQL = f"""
SELECT CAST({PICKUP} AS DATE) AS pickup_date,
       max(CASE WHEN isnan({TIP}) THEN NULL ELSE {TIP} END) AS max_tip
FROM yellow_trips GROUP BY 1
"""


def largest_tip_day(trips: DataFrame, ts: str = PICKUP, tip: str = TIP) -> DataFrame:
    """``(pickup_date, max_tip)`` for the day or days holding the table's largest tip.

    One scan: the per-day maxima are a small aggregate (one row per calendar day), and
    the overall maximum is the largest of them, taken over that small table with a
    window, so the days are those whose maximum equals it.
    """
    daily = daily_max_tip(trips, ts, tip)
    top = F.max("max_tip").over(Window.partitionBy())
    return daily.select("pickup_date", "max_tip", top.alias("_top")).where(
        F.col("max_tip") == F.col("_top")
    ).select("pickup_date", "max_tip")


LARGEST_TIP_DAY_SQL = f"""
WITH t AS (SELECT {PICKUP} AS ts, CASE WHEN isnan({TIP}) THEN NULL ELSE {TIP} END AS tip FROM yellow_trips)
SELECT DISTINCT CAST(ts AS DATE) AS pickup_date, tip AS max_tip
FROM t WHERE tip = (SELECT max(tip) FROM t)
"""


def tips_by_payment_type(trips: DataFrame, tip: str = TIP, payment: str = "payment_type") -> DataFrame:
    """``(payment_type, trips, tipped_trips, avg_tip)`` per payment type.

    ``tipped_trips`` counts tips above zero and ``avg_tip`` is the mean of the
    non-missing tips (NaN read as missing). Cash tips are not recorded by the meter,
    which this report makes visible. Null payment types form one row.
    """
    value = nan_as_null(F.col(tip))
    return trips.groupBy(F.col(payment).alias("payment_type")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(value > 0, 1)).alias("tipped_trips"),
        F.avg(value).alias("avg_tip"),
    )


TIPS_BY_PAYMENT_TYPE_SQL = f"""
SELECT payment_type, count(*) AS trips, count(*) FILTER (WHERE {TIP} > 0) AS tipped_trips,
       avg(CASE WHEN isnan({TIP}) THEN NULL ELSE {TIP} END) AS avg_tip
FROM yellow_trips GROUP BY 1
"""


# ---------------------------------------------------------------- destinations


def _zone_ids_named(zones: DataFrame, name: str) -> DataFrame:
    return zone_names(zones).where(F.col("zone") == F.lit(name)).select(F.col("LocationID").alias("_origin_id"))


def popular_destinations(
    trips: DataFrame,
    zones: DataFrame,
    origin: str = DEFAULT_ORIGIN,
    day: str | _dt.date = DEFAULT_ORIGIN_DAY,
    ts: str = PICKUP,
) -> DataFrame:
    """``(dropoff_zone, trip_count)`` for trips picked up on ``day`` in a zone named ``origin``.

    Every zone id carrying the name counts. Drop-off names come from the lookup; ids
    sharing a name merge, and null, unknown and unnamed ids form one null row. Ordered
    by ``trip_count`` descending.
    """
    origin_ids = _zone_ids_named(zones, origin)
    if is_small(origin_ids, MAX_ZONE_ROWS):
        origin_ids = F.broadcast(origin_ids)
    picked = _on_pickup_day(trips, ts, day).join(origin_ids, F.col(PU) == F.col("_origin_id"), "left_semi")
    by_id = picked.groupBy(DO).agg(F.count(F.lit(1)).alias("_n"))
    named = enrich_zones(by_id, zones, pickup_id=None, dropoff_id=DO)
    counts = named.groupBy("dropoff_zone").agg(F.sum("_n").alias("trip_count"))
    return order_by_metric(counts, "trip_count", nulls_first=False)


def top_destination(
    trips: DataFrame,
    zones: DataFrame,
    origin: str = DEFAULT_ORIGIN,
    day: str | _dt.date = DEFAULT_ORIGIN_DAY,
    ts: str = PICKUP,
) -> DataFrame:
    """The most frequent drop-off name of :func:`popular_destinations`.

    Ties go to the smallest name in code-point order; a null name loses to any name.
    Empty when no trip matches.
    """
    return top_k(popular_destinations(trips, zones, origin, day, ts), "trip_count", ["dropoff_zone"], 1)


def destination_counts(trips: DataFrame, zones: DataFrame, ts: str = PICKUP) -> DataFrame:
    """``(pickup_date, pickup_zone, dropoff_zone, trip_count)`` over the whole table.

    Any popular-destination ranking is a filter of this table on one pickup name and day.
    """
    by_ids = trips.groupBy(day_of(ts).alias("pickup_date"), PU, DO).agg(F.count(F.lit(1)).alias("_n"))
    named = enrich_zones(by_ids, zones)
    return named.groupBy("pickup_date", "pickup_zone", "dropoff_zone").agg(F.sum("_n").alias("trip_count"))


DESTINATION_COUNTS_SQL = f"""
WITH z AS ({ZONE_NAMES_SQL})
SELECT CAST(y.{PICKUP} AS DATE) AS pickup_date, pu.zone AS pickup_zone, drp.zone AS dropoff_zone,
       count(*) AS trip_count
FROM yellow_trips y
LEFT JOIN z pu ON y.PULocationID = pu.LocationID
LEFT JOIN z drp ON y.DOLocationID = drp.LocationID
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- routes


def _route_totals(trips: DataFrame, zones: DataFrame, total: str, missing: str | None) -> DataFrame:
    """Per route label: ``trips``, ``fared`` (non-null totals) and ``_sum`` of totals."""
    by_ids = trips.groupBy(PU, DO).agg(
        F.count(F.lit(1)).alias("_trips"),
        F.count(F.col(total)).alias("_fared"),
        F.sum(F.col(total)).alias("_sum"),
    )
    named = enrich_zones(by_ids, zones)
    return named.groupBy(route_label("pickup_zone", "dropoff_zone", missing).alias("from_to")).agg(
        F.sum("_trips").alias("trips"),
        F.sum("_fared").alias("fared"),
        F.sum("_sum").alias("_sum"),
    )


def _mean(totals: DataFrame) -> DataFrame:
    return totals.withColumn("avg_fare", F.try_divide(F.col("_sum"), F.col("fared")))


def priciest_routes(trips: DataFrame, zones: DataFrame, total: str = TOTAL) -> DataFrame:
    """``(from_to, avg_fare)`` for every directed route label, by mean total descending.

    The label is ``'<pickup name> / <drop-off name>'`` where a missing name contributes
    the empty string. Null means sort first. No date filter, no minimum count.
    """
    means = _mean(_route_totals(trips, zones, total, None)).select("from_to", "avg_fare")
    return order_by_metric(means, "avg_fare", nulls_first=True)


def route_fares(trips: DataFrame, zones: DataFrame, total: str = TOTAL) -> DataFrame:
    """``(from_to, trips, fared, avg_fare)`` per route label, missing names shown as ``Unknown``."""
    return _mean(_route_totals(trips, zones, total, "Unknown")).select("from_to", "trips", "fared", "avg_fare")


def top_route_labeled(trips: DataFrame, zones: DataFrame, total: str = TOTAL) -> DataFrame:
    """The route label (missing names as ``Unknown``) with the largest mean total.

    A null mean never wins (empty if every mean is null); equal means go to the
    smallest label in code-point order.
    """
    means = route_fares(trips, zones, total).select("from_to", "avg_fare").where(F.col("avg_fare").isNotNull())
    return top_k(means, "avg_fare", ["from_to"], 1)


# ---------------------------------------------------------------- speeds


def zone_pair_speed(trips: DataFrame, zones: DataFrame, ts: str = PICKUP,
                    dropoff: str = "tpep_dropoff_datetime", distance: str = "trip_distance") -> DataFrame:
    """``(pickup_borough, dropoff_borough, trips, miles, hours, mph)`` per borough pair.

    Only trips with a usable duration (drop-off after pickup) and a known, non-negative
    distance count. ``mph`` is total miles over total hours, so very short trips do not
    dominate. Trips are aggregated on zone ids first and named afterwards; unknown
    zones give a null borough.
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, `{ts}`, `{dropoff}`)")
    usable = trips.where((micros > 0) & (nan_as_null(F.col(distance)) >= 0))
    by_ids = usable.groupBy(PU, DO).agg(
        F.count(F.lit(1)).alias("_trips"),
        F.sum(distance).alias("_miles"),
        F.sum(micros).alias("_micros"),
    )
    named = enrich_zones(by_ids, zones, with_borough=True)
    return (
        named.groupBy("pickup_borough", "dropoff_borough")
        .agg(F.sum("_trips").alias("trips"), F.sum("_miles").alias("miles"), F.sum("_micros").alias("_micros"))
        .select(
            "pickup_borough",
            "dropoff_borough",
            "trips",
            "miles",
            (F.col("_micros") / 3.6e9).alias("hours"),
            (F.col("miles") / (F.col("_micros") / 3.6e9)).alias("mph"),
        )
    )


ZONE_PAIR_SPEED_SQL = f"""
WITH z AS ({ZONE_NAMES_SQL}),
t AS (SELECT PULocationID, DOLocationID, trip_distance AS miles,
             epoch_us(tpep_dropoff_datetime) - epoch_us({PICKUP}) AS us
      FROM yellow_trips
      WHERE epoch_us(tpep_dropoff_datetime) - epoch_us({PICKUP}) > 0 AND trip_distance >= 0 AND NOT isnan(trip_distance))
SELECT pu.borough AS pickup_borough, drp.borough AS dropoff_borough, count(*) AS trips,
       sum(miles) AS miles, sum(us) / 3.6e9 AS hours, sum(miles) / (sum(us) / 3.6e9) AS mph
FROM t
LEFT JOIN z pu ON t.PULocationID = pu.LocationID
LEFT JOIN z drp ON t.DOLocationID = drp.LocationID
GROUP BY 1, 2
"""

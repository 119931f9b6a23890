"""How long rides between two zones take."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def route_travel_times(trips: DataFrame) -> DataFrame:
    """``(pu_location_id, do_location_id, trips, median_seconds, p90_seconds)`` per directed pair of zones.

    ``trips`` has the common columns of :func:`~farebox.plans.feeds.union_trip_feeds`. Rides without
    a drop-off or with one before the pickup are left out; a null zone id is a value of its own.
    Both times are exact and occur in the data: the smallest that at least half, or nine tenths, of
    the pair's rides do not exceed. Rides are first counted by duration in every task, so a pair
    with a third of all rides reaches its window as one row per distinct duration.
    """
    micros = F.expr("timestampdiff(MICROSECOND, pickup_ts, dropoff_ts)")
    pair = ["pu_location_id", "do_location_id"]
    counts = trips.select(*pair, micros.alias("micros")).where("micros >= 0").groupBy(*pair, "micros").agg(F.count(F.lit(1)).alias("n"))
    up_to = Window.partitionBy(*pair).orderBy("micros").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumns({"reached": F.sum("n").over(up_to), "trips": F.sum("n").over(Window.partitionBy(*pair))})
    first = lambda tenths: F.min(F.when(F.col("reached") * 10 >= F.col("trips") * tenths, F.col("micros"))) / 1e6
    return ranked.groupBy(*pair).agg(F.max("trips").alias("trips"), first(5).alias("median_seconds"), first(9).alias("p90_seconds"))

"""Revenue of the cab feeds by month and pickup zone."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.joins import nan_as_null
from farebox.plans.feeds import FeedSpec
from farebox.plans.zones import enrich_zones

AMOUNTS = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "total_amount",
)


def monthly_zone_revenue(feeds: Mapping[FeedSpec, DataFrame], zones: DataFrame) -> DataFrame:
    """Trips, the sum of each amount and mean passengers and miles per feed, pickup month and pickup zone.

    Sums are rounded to cents and skip null and NaN; corrections with negative amounts lower them.
    Null zone ids form their own groups. Trips are aggregated on ids in every task before a shuffle,
    and only the few sums are named, so a busy zone costs one row per task.
    """
    known = lambda name: nan_as_null(F.col(name).cast("double")).alias(name)
    parts = [
        df.select(F.lit(spec.dataset).alias("dataset"), F.trunc(spec.pickup, "month").alias("month"),
                  F.col(spec.pickup_zone).cast("bigint").alias("location_id"),
                  *map(known, (*AMOUNTS, "passenger_count", "trip_distance")))
        for spec, df in feeds.items()
    ]
    cents: list[Column] = [F.round(F.sum(name), 2).alias(name) for name in AMOUNTS]
    sums = reduce(DataFrame.unionByName, parts).groupBy("dataset", "month", "location_id").agg(
        F.count(F.lit(1)).alias("trips"), *cents,
        F.avg("passenger_count").alias("avg_passengers"), F.avg("trip_distance").alias("avg_miles"))
    named = enrich_zones(sums, zones, pickup_id="location_id", dropoff_id=None, with_borough=True)
    return named.select("dataset", "month", "location_id", F.col("pickup_zone").alias("zone"),
                        F.col("pickup_borough").alias("borough"), "trips", *AMOUNTS, "avg_passengers", "avg_miles")

"""The cab trip table that reports run on: both cab feeds, checked, without repeats, with zone names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.dates import file_period
from farebox.operators.copies import each_copy
from farebox.operators.joins import is_small
from farebox.plans.feeds import GREEN, YELLOW, FeedSpec
from farebox.plans.zones import MAX_ZONE_ROWS, ZONE_NAMES_SQL, zone_names
from farebox.session import new_work_path
from farebox.sinks.tables import Target, replace_table

# Columns that keep their names, with the type that holds both feeds' values.
TRIP_COLUMNS = {
    "VendorID": "bigint", "passenger_count": "double", "trip_distance": "double", "RatecodeID": "double", "store_and_fwd_flag": "string",
    "payment_type": "double", "trip_type": "double", "fare_amount": "double", "extra": "double", "mta_tax": "double", "tip_amount": "double",
    "tolls_amount": "double", "ehail_fee": "double", "improvement_surcharge": "double", "total_amount": "double",
    "congestion_surcharge": "double", "src_file": "string",
}


def cab_trips(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """One cab feed in the columns of the warehouse; a column that it lacks is null."""
    have = {c.lower() for c in df.columns}
    return df.select(
        F.lit(spec.dataset).alias("dataset"),
        F.col(spec.pickup).alias("pickup_ts"),
        F.col(spec.dropoff).alias("dropoff_ts"),
        F.col(spec.pickup_zone).cast("bigint").alias("pu_location_id"),
        F.col(spec.dropoff_zone).cast("bigint").alias("do_location_id"),
        *[(F.col(c) if c.lower() in have else F.lit(None)).cast(t).alias(c) for c, t in TRIP_COLUMNS.items()],
    )


def mark_repeats(trips: DataFrame, file_column: str = "src_file") -> DataFrame:
    """Adds ``repeat``: true for all but one of the rows that are equal except for their file, where one from the smallest file stays.

    Null equals null and NaN equals NaN. Equal rows are counted in every task before anything is shuffled, and written
    out again from their count, so that a row repeated any number of times never gathers in one task.
    """
    columns = [F.col(f"`{c}`") for c in trips.columns]
    counted = trips.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    equal = Window.partitionBy(*[F.col(f"`{c}`") for c in trips.columns if c != file_column])
    first = counted.withColumn("_first", F.col(file_column).eqNullSafe(F.min(file_column).over(equal)))
    copies = each_copy(first, "_copies", "_copy")
    return copies.select(*columns, (~F.col("_first") | (F.col("_copy") > 1)).alias("repeat"))


def checked_trips(yellow: DataFrame, green: DataFrame, zones: DataFrame) -> DataFrame:
    """Every row of both cab feeds with zone names and boroughs, and ``faults``, the words that apply in this order.

    ``repeat``: a copy, see :func:`mark_repeats`. ``pickup``: neither in the file's month nor in the one before.
    ``dropoff``: missing or before the pickup. ``zone``: a zone id is missing or unknown. Negative amounts are no fault.
    """
    trips = mark_repeats(cab_trips(yellow, YELLOW).unionByName(cab_trips(green, GREEN)))
    names = zone_names(zones)
    small = is_small(names, MAX_ZONE_ROWS)
    for side, key in (("pickup", "pu_location_id"), ("dropoff", "do_location_id")):
        lookup = names.select(F.col("LocationID").alias(f"_{side}"), F.col("zone").alias(f"{side}_zone"), F.col("borough").alias(f"{side}_borough"))
        trips = trips.join(F.broadcast(lookup) if small else lookup, F.col(key) == F.col(f"_{side}"), "left")
    month, period = F.trunc("pickup_ts", "month"), file_period("src_file")
    on_time = F.coalesce(month.isin(period, F.add_months(period, -1)), F.lit(False))
    ends_later = F.coalesce(F.col("dropoff_ts") >= F.col("pickup_ts"), F.lit(False))
    faults = {"repeat": F.col("repeat"), "pickup": ~on_time, "dropoff": ~ends_later, "zone": F.col("_pickup").isNull() | F.col("_dropoff").isNull()}
    return trips.withColumn("faults", F.array_compact(F.array(*[F.when(test, word) for word, test in faults.items()]))).drop(
        "repeat", "_pickup", "_dropoff")


def build_trip_warehouse(yellow: DataFrame, green: DataFrame, zones: DataFrame, warehouse: Target, quarantine: Target) -> None:
    """Replaces the warehouse table with the rows of :func:`checked_trips` that have no faults, and the quarantine table with all others.

    The rows are checked once and kept in the session's shared folder until both tables are written, so these always fit together.
    """
    spark = yellow.sparkSession
    checked = checked_trips(yellow, green, zones)
    staged = new_work_path(spark, "checked-trips")
    checked.withColumn("faulty", F.size("faults") > 0).write.partitionBy("faulty").parquet(staged)
    rows = spark.read.schema(checked.schema.add("faulty", "boolean")).parquet(staged)
    replace_table(rows.where("not faulty").drop("faulty"), warehouse)
    replace_table(rows.where("faulty").drop("faulty"), quarantine)


def _feed_sql(spec: FeedSpec, lacking: tuple[str, ...]) -> str:
    columns = ", ".join(f"CAST({'NULL' if c in lacking else c} AS {'VARCHAR' if t == 'string' else t}) AS {c}" for c, t in TRIP_COLUMNS.items())
    return (f"SELECT '{spec.dataset}' AS dataset, {spec.pickup} AS pickup_ts, {spec.dropoff} AS dropoff_ts, "
            f"PULocationID AS pu_location_id, DOLocationID AS do_location_id, {columns} FROM {spec.table}")


# All cab trips with their faults, in DuckDB SQL over the views yellow_trips, green_trips and taxi_zones.
CHECKED_TRIPS_SQL = f"""
WITH z AS ({ZONE_NAMES_SQL}),
trips AS ({_feed_sql(YELLOW, ("trip_type", "ehail_fee"))} UNION ALL {_feed_sql(GREEN, ())}),
numbered AS (
  SELECT *, row_number() OVER (
              PARTITION BY dataset, pickup_ts, dropoff_ts, pu_location_id, do_location_id, {", ".join(c for c in TRIP_COLUMNS if c != "src_file")}
              ORDER BY src_file) AS copy,
         CAST(regexp_extract(src_file, '_(\\d+-\\d+)[.]', 1) || '-01' AS DATE) AS file_month
  FROM trips)
SELECT n.* EXCLUDE (copy, file_month), pu.zone AS pickup_zone, pu.borough AS pickup_borough, drp.zone AS dropoff_zone, drp.borough AS dropoff_borough,
       list_filter([CASE WHEN copy > 1 THEN 'repeat' END,
                    CASE WHEN date_diff('month', date_trunc('month', pickup_ts), file_month) NOT IN (0, 1) THEN 'pickup' END,
                    CASE WHEN dropoff_ts IS NULL OR dropoff_ts < pickup_ts THEN 'dropoff' END,
                    CASE WHEN pu.LocationID IS NULL OR drp.LocationID IS NULL THEN 'zone' END], lambda w: w IS NOT NULL) AS faults
FROM numbered n
LEFT JOIN z pu ON n.pu_location_id = pu.LocationID
LEFT JOIN z drp ON n.do_location_id = drp.LocationID
"""

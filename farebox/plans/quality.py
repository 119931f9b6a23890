"""Data-quality reports on the trip feeds and the zone lookup."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.joins import is_small
from farebox.plans.zones import MAX_ZONE_ROWS, ZONE_NAMES_SQL, zone_names

YELLOW_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "src_file",
)


def duplicate_rows_by_file(trips: DataFrame, source_column: str = "src_file") -> DataFrame:
    """``(src_file, rows, distinct_rows, repeats)`` per monthly file.

    Two rows are the same when every column is equal or null in both (``GROUP BY``
    semantics). The first aggregate shuffles on the hash of the whole row, so a file
    holding a third of the data still spreads over every task; the second aggregate is
    partial per task and shuffles one row per file and task.
    """
    cols = [F.col(f"`{c}`") for c in trips.columns]
    per_row = trips.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(source_column).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeats", F.col("rows") - F.col("distinct_rows"))


DUPLICATE_ROWS_BY_FILE_SQL = f"""
SELECT src_file, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeats
FROM (SELECT {", ".join(YELLOW_COLUMNS)}, count(*) AS n FROM yellow_trips GROUP BY ALL) t
GROUP BY src_file
"""


def null_profile(trips: DataFrame, source_column: str = "src_file") -> DataFrame:
    """``(src_file, column_name, rows, null_count)`` for every file and every other column.

    One aggregate computes all counts per file in a single scan; ``unpivot`` then turns
    the per-column counts into rows. NaN counts as missing in floating-point columns.
    """
    fields = [f for f in trips.schema.fields if f.name != source_column]
    counts = []
    for f in fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        counts.append(F.count(F.when(missing, 1)).alias(f.name))
    wide = trips.groupBy(source_column).agg(F.count(F.lit(1)).alias("_rows"), *counts)
    # Rename the count columns so their names cannot clash with the id columns.
    wide = wide.toDF(source_column, "_rows", *[f"_c{i}" for i in range(len(fields))])
    long = wide.unpivot(
        [source_column, "_rows"],
        [F.col(f"_c{i}").alias(f.name) for i, f in enumerate(fields)],
        "column_name",
        "null_count",
    )
    return long.select(source_column, "column_name", F.col("_rows").alias("rows"), "null_count")


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT src_file, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c not in ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                                      "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type")
       else "")
    + ") AS null_count FROM yellow_trips GROUP BY src_file"
    for c in YELLOW_COLUMNS if c != "src_file"
)


def unmatched_zone_ids(
    trips: DataFrame,
    zones: DataFrame,
    pickup_id: str = "PULocationID",
    dropoff_id: str = "DOLocationID",
) -> DataFrame:
    """``(side, location_id, trip_count)`` for zone ids in trips that match no zone.

    Both sides come from one scan (each trip yields a pickup and a drop-off id), are
    counted per id with partial aggregation, and only then anti-joined to the lookup.
    A null id never matches, so it forms its own row.
    """
    sides = trips.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("side"), F.col(pickup_id).cast("bigint").alias("location_id")),
                F.struct(F.lit("dropoff").alias("side"), F.col(dropoff_id).cast("bigint").alias("location_id")),
            )
        ).alias("_s")
    ).select("_s.side", "_s.location_id")
    counts = sides.groupBy("side", "location_id").agg(F.count(F.lit(1)).alias("trip_count"))
    ids = zone_names(zones).select(F.col("LocationID").alias("_zone_id"))
    if is_small(ids, MAX_ZONE_ROWS):
        ids = F.broadcast(ids)
    return counts.join(ids, F.col("location_id") == F.col("_zone_id"), "left_anti")


UNMATCHED_ZONE_IDS_SQL = """
SELECT side, location_id, count(*) AS trip_count
FROM (SELECT 'pickup' AS side, PULocationID AS location_id FROM yellow_trips
      UNION ALL SELECT 'dropoff', DOLocationID FROM yellow_trips) t
WHERE location_id IS NULL OR location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1, 2
"""


def zone_name_collisions(zones: DataFrame) -> DataFrame:
    """``(zone, ids, n_ids)`` for every non-missing name held by two or more zone ids.

    Names compare exactly (case, spaces, accents). The lookup is small, so collecting
    each name's ids into an array is bounded by the ids sharing that name.
    """
    named = zone_names(zones).where(F.col("zone").isNotNull())
    return (
        named.groupBy("zone")
        .agg(F.array_sort(F.collect_list("LocationID")).alias("ids"))
        .withColumn("n_ids", F.size("ids").cast("bigint"))
        .where(F.col("n_ids") >= 2)
    )


ZONE_NAME_COLLISIONS_SQL = f"""
SELECT zone, list_sort(list(LocationID)) AS ids, count(*) AS n_ids
FROM ({ZONE_NAMES_SQL}) z
WHERE zone IS NOT NULL
GROUP BY zone HAVING count(*) >= 2
"""


def dropoff_before_pickup_by_file(feeds: dict) -> DataFrame:
    """``(dataset, src_file, rows, missing_dropoff, dropoff_before_pickup)`` per monthly file.

    Meters sometimes report no drop-off, or one earlier than the pickup; such trips
    have no usable duration. One aggregate per file, partial per task.
    """
    parts = []
    for spec, df in feeds.items():
        pickup, dropoff = F.col(spec.pickup), F.col(spec.dropoff)
        parts.append(
            df.select(
                F.lit(spec.dataset).alias("dataset"),
                F.col("src_file"),
                F.when(dropoff.isNull(), 1).otherwise(0).alias("_missing"),
                F.when(dropoff < pickup, 1).otherwise(0).alias("_before"),
            )
        )
    return reduce(DataFrame.unionByName, parts).groupBy("dataset", "src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("_missing").cast("bigint").alias("missing_dropoff"),
        F.sum("_before").cast("bigint").alias("dropoff_before_pickup"),
    )


DROPOFF_BEFORE_PICKUP_BY_FILE_SQL = """
SELECT dataset, src_file, count(*) AS rows,
       count(*) FILTER (WHERE dropoff IS NULL) AS missing_dropoff,
       count(*) FILTER (WHERE dropoff < pickup) AS dropoff_before_pickup
FROM (SELECT 'yellow' AS dataset, src_file, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
      FROM yellow_trips
      UNION ALL SELECT 'green', src_file, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
      UNION ALL SELECT 'fhv', src_file, pickup_datetime, dropOff_datetime FROM fhv_trips) t
GROUP BY 1, 2
"""


def negative_amounts_by_file(feeds: dict) -> DataFrame:
    """``(dataset, src_file, rows, negative_rows, negative_total)`` per monthly file of the cab feeds.

    Refunds and corrections arrive as rows with a negative ``total_amount``;
    ``negative_total`` is their sum (null when a file has none). Feeds without
    amounts are skipped.
    """
    parts = []
    for spec, df in feeds.items():
        if spec.total is None:
            continue
        total = F.col(spec.total)
        negative = total < 0
        parts.append(
            df.select(
                F.lit(spec.dataset).alias("dataset"),
                F.col("src_file"),
                F.when(negative, 1).otherwise(0).alias("_neg"),
                F.when(negative, total).alias("_neg_amount"),
            )
        )
    return reduce(DataFrame.unionByName, parts).groupBy("dataset", "src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("_neg").cast("bigint").alias("negative_rows"),
        F.sum("_neg_amount").alias("negative_total"),
    )


NEGATIVE_AMOUNTS_BY_FILE_SQL = """
SELECT dataset, src_file, count(*) AS rows,
       count(*) FILTER (WHERE total_amount < 0) AS negative_rows,
       sum(total_amount) FILTER (WHERE total_amount < 0) AS negative_total
FROM (SELECT 'yellow' AS dataset, src_file, total_amount FROM yellow_trips
      UNION ALL SELECT 'green', src_file, total_amount FROM green_trips) t
GROUP BY 1, 2
"""


# Trip duration buckets: label and upper bound in minutes (exclusive), last one open.
DURATION_BUCKETS = (("0-10", 10), ("10-30", 30), ("30-60", 60), ("60-180", 180), ("180-1440", 1440), ("1440+", None))


def trip_duration_profile(
    trips: DataFrame,
    pickup: str = "tpep_pickup_datetime",
    dropoff: str = "tpep_dropoff_datetime",
    source_column: str = "src_file",
) -> DataFrame:
    """``(src_file, duration_bucket, trip_count)``: trips per monthly file and duration range.

    The duration is the exact elapsed time from pickup to drop-off. Buckets are
    ``missing`` (either time null), ``negative``, then the minute ranges of
    :data:`DURATION_BUCKETS`; very long trips point at meters left running. Only
    buckets holding trips appear.
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, `{pickup}`, `{dropoff}`)")
    bucket = F.when(micros.isNull(), "missing").when(micros < 0, "negative")
    for label, upper in DURATION_BUCKETS:
        bucket = bucket.when(micros < upper * 60_000_000, label) if upper is not None else bucket.otherwise(label)
    return trips.groupBy(F.col(source_column), bucket.alias("duration_bucket")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


TRIP_DURATION_PROFILE_SQL = """
WITH d AS (SELECT src_file, epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS us FROM yellow_trips)
SELECT src_file,
       CASE WHEN us IS NULL THEN 'missing' WHEN us < 0 THEN 'negative'
            WHEN us < 600000000 THEN '0-10' WHEN us < 1800000000 THEN '10-30'
            WHEN us < 3600000000 THEN '30-60' WHEN us < 10800000000 THEN '60-180'
            WHEN us < 86400000000 THEN '180-1440' ELSE '1440+' END AS duration_bucket,
       count(*) AS trip_count
FROM d GROUP BY 1, 2
"""

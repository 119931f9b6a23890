"""The three trip feeds (yellow, green, for-hire) side by side.

A feed is a set of monthly files named ``<dataset>_tripdata_<yyyy>-<MM>.parquet``; each
row knows its file in ``src_file``. The feeds spell the same facts differently, so each
has a :class:`FeedSpec` naming its columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.dates import file_period, month_range, year_month_of


@dataclass(frozen=True)
class FeedSpec:
    """Column names of one trip feed."""

    dataset: str
    table: str
    file_prefix: str
    pickup: str
    dropoff: str
    pickup_zone: str
    dropoff_zone: str
    tip: str | None
    total: str | None


# The three feeds: dataset name, table name, monthly file prefix and column spellings.
YELLOW = FeedSpec("yellow", "yellow_trips", "yellow_tripdata", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                  "PULocationID", "DOLocationID", "tip_amount", "total_amount")
GREEN = FeedSpec("green", "green_trips", "green_tripdata", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                 "PULocationID", "DOLocationID", "tip_amount", "total_amount")
FHV = FeedSpec("fhv", "fhv_trips", "fhv_tripdata", "pickup_datetime", "dropOff_datetime",
               "PUlocationID", "DOlocationID", None, None)
FEEDS: tuple[FeedSpec, ...] = (YELLOW, GREEN, FHV)

DEFAULT_START = "2019-01"
DEFAULT_END = "2020-12"


def _dataset(spec: FeedSpec):
    return F.lit(spec.dataset).alias("dataset")


def common_trips(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """One feed in the common trip columns."""
    def amount(name: str | None):
        return F.col(name).cast("double") if name else F.lit(None).cast("double")

    return df.select(
        _dataset(spec),
        F.col(spec.pickup).cast("timestamp_ntz").alias("pickup_ts"),
        F.col(spec.dropoff).cast("timestamp_ntz").alias("dropoff_ts"),
        F.col(spec.pickup_zone).cast("bigint").alias("pu_location_id"),
        F.col(spec.dropoff_zone).cast("bigint").alias("do_location_id"),
        amount(spec.tip).alias("tip_amount"),
        amount(spec.total).alias("total_amount"),
        F.col("src_file"),
    )


def union_trip_feeds(feeds: Mapping[FeedSpec, DataFrame]) -> DataFrame:
    """All trips of all feeds in one table: ``dataset, pickup_ts, dropoff_ts, pu_location_id,
    do_location_id, tip_amount, total_amount, src_file``. Repeats are kept (``UNION ALL``)."""
    return reduce(DataFrame.unionByName, [common_trips(df, spec) for spec, df in feeds.items()])


UNION_TRIP_FEEDS_SQL = """
SELECT 'yellow' AS dataset, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id, tip_amount, total_amount, src_file
FROM yellow_trips
UNION ALL
SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
       tip_amount, total_amount, src_file
FROM green_trips
UNION ALL
SELECT 'fhv', pickup_datetime, dropOff_datetime, CAST(PUlocationID AS BIGINT), CAST(DOlocationID AS BIGINT),
       NULL, NULL, src_file
FROM fhv_trips
"""


def monthly_counts_by_dataset(feeds: Mapping[FeedSpec, DataFrame]) -> DataFrame:
    """``(dataset, year_num, year_month, record_count)`` per feed and pickup month."""
    parts = []
    for spec, df in feeds.items():
        year, month = year_month_of(spec.pickup)
        parts.append(df.select(_dataset(spec), year.alias("year_num"), month.alias("year_month")))
    return reduce(DataFrame.unionByName, parts).groupBy("dataset", "year_num", "year_month").agg(
        F.count(F.lit(1)).alias("record_count")
    )


MONTHLY_COUNTS_BY_DATASET_SQL = """
SELECT dataset, extract(year FROM ts) AS year_num, extract(month FROM ts) AS year_month, count(*) AS record_count
FROM (SELECT 'yellow' AS dataset, tpep_pickup_datetime AS ts FROM yellow_trips
      UNION ALL SELECT 'green', lpep_pickup_datetime FROM green_trips
      UNION ALL SELECT 'fhv', pickup_datetime FROM fhv_trips) t
GROUP BY 1, 2, 3
"""


def stray_rows_by_file(feeds: Mapping[FeedSpec, DataFrame]) -> DataFrame:
    """``(dataset, src_file, rows, stray_rows, earliest, latest)`` per monthly file.

    A stray row's pickup is null or outside the month that the file's name states. Rows are
    first counted per file and pickup month, in every task; names are parsed for those few
    counts only.
    """
    parts = [df.select(_dataset(spec), "src_file", F.col(spec.pickup).alias("_ts")) for spec, df in feeds.items()]
    by_month = reduce(DataFrame.unionByName, parts).groupBy(
        "dataset", "src_file", F.year("_ts").alias("_year"), F.month("_ts").alias("_month")
    ).agg(F.count(F.lit(1)).alias("_rows"), F.min("_ts").alias("_first"), F.max("_ts").alias("_last"))
    inside = (F.col("_year") == F.year(file_period("src_file"))) & (F.col("_month") == F.month(file_period("src_file")))
    return by_month.groupBy("dataset", "src_file").agg(
        F.sum("_rows").alias("rows"),
        F.sum(F.when(inside, 0).otherwise(F.col("_rows"))).cast("bigint").alias("stray_rows"),
        F.min("_first").alias("earliest"),
        F.max("_last").alias("latest"),
    )


STRAY_ROWS_BY_FILE_SQL = """
WITH t AS (
  SELECT 'yellow' AS dataset, src_file, tpep_pickup_datetime AS ts FROM yellow_trips
  UNION ALL SELECT 'green', src_file, lpep_pickup_datetime FROM green_trips
  UNION ALL SELECT 'fhv', src_file, pickup_datetime FROM fhv_trips),
p AS (SELECT *, strptime(regexp_extract(src_file, '_(\\d{4}-\\d{2})\\.', 1) || '-01', '%Y-%m-%d') AS start FROM t)
SELECT dataset, src_file, count(*) AS rows,
       count(*) FILTER (WHERE ts IS NULL OR ts < start OR ts >= start + INTERVAL 1 MONTH) AS stray_rows,
       min(ts) AS earliest, max(ts) AS latest
FROM p GROUP BY 1, 2
"""


def feed_coverage(
    spark: SparkSession,
    feeds: Mapping[FeedSpec, DataFrame],
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """``(dataset, period, expected, rows)`` per feed and month expected or present.

    The expected months come from exploding a month sequence per dataset (no join of
    every dataset with every month). Expected months (0 rows) and the months the files
    name (row counts per file, whose names are parsed afterwards) are combined by a union and one
    aggregate, with no join. A month inside the range with ``rows`` 0 is a missing file.
    """
    present = reduce(
        DataFrame.unionByName,
        [df.select(_dataset(spec), "src_file") for spec, df in feeds.items()],
    ).groupBy("dataset", "src_file").agg(F.count(F.lit(1)).alias("rows")).select(
        "dataset", file_period("src_file").alias("period"), F.lit(False).alias("expected"), "rows"
    ).where(F.col("period").isNotNull())
    names = spark.createDataFrame([(spec.dataset,) for spec in feeds], "dataset string")
    expected = names.select(
        "dataset",
        F.explode(month_range(start, end)).alias("period"),
        F.lit(True).alias("expected"),
        F.lit(0).cast("bigint").alias("rows"),
    )
    return expected.unionByName(present).groupBy("dataset", "period").agg(
        F.max("expected").alias("expected"), F.sum("rows").cast("bigint").alias("rows")
    )


FEED_COVERAGE_SQL = f"""
WITH present AS (
  SELECT dataset,
         CAST(strptime(regexp_extract(src_file, '_(\\d{{4}}-\\d{{2}})\\.', 1) || '-01', '%Y-%m-%d') AS DATE) AS period,
         count(*) AS rows
  FROM (SELECT 'yellow' AS dataset, src_file FROM yellow_trips
        UNION ALL SELECT 'green', src_file FROM green_trips
        UNION ALL SELECT 'fhv', src_file FROM fhv_trips) t
  GROUP BY 1, 2),
months AS (SELECT CAST(m AS DATE) AS period
           FROM range(DATE '{DEFAULT_START}-01', DATE '{DEFAULT_END}-01' + INTERVAL 1 MONTH, INTERVAL 1 MONTH) r(m)),
expected AS (SELECT d.dataset, m.period FROM (VALUES ('yellow'), ('green'), ('fhv')) d(dataset), months m)
SELECT coalesce(e.dataset, p.dataset) AS dataset, coalesce(e.period, p.period) AS period,
       e.dataset IS NOT NULL AS expected, coalesce(p.rows, 0) AS rows
FROM expected e FULL OUTER JOIN present p ON e.dataset = p.dataset AND e.period = p.period
"""


def base_activity_by_month(fhv: DataFrame, spec: FeedSpec = FHV) -> DataFrame:
    """``(dispatching_base_num, year_num, year_month, trip_count, month_share)`` for for-hire trips.

    Trips per dispatching base and pickup month, and the base's share of that month's
    trips, to watch a base that dominates the feed. A base holding a large share of
    all trips costs one partial row per task; the share is a window over the small
    per-base table, partitioned by month.
    """
    year, month = year_month_of(spec.pickup)
    per_base = fhv.groupBy(
        F.col("dispatching_base_num"), year.alias("year_num"), month.alias("year_month")
    ).agg(F.count(F.lit(1)).alias("trip_count"))
    month_total = F.sum("trip_count").over(Window.partitionBy("year_num", "year_month"))
    return per_base.withColumn("month_share", F.col("trip_count") / month_total)


BASE_ACTIVITY_BY_MONTH_SQL = """
SELECT dispatching_base_num, year_num, year_month, trip_count,
       trip_count / sum(trip_count) OVER (PARTITION BY year_num, year_month) AS month_share
FROM (SELECT dispatching_base_num, extract(year FROM pickup_datetime) AS year_num,
             extract(month FROM pickup_datetime) AS year_month, count(*) AS trip_count
      FROM fhv_trips GROUP BY 1, 2, 3) t
"""

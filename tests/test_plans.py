"""Plan shape: joins broadcast the lookup, filters reach the scan, reports run no Python."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from farebox import jobs
from farebox.sinks.files import read_lake, write_lake

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")

REPORTS = [
    "trips_on_day", "daily_counts", "monthly_counts", "largest_tip_trips", "daily_max_tip", "largest_tip_day",
    "popular_destinations", "top_destination", "destination_counts", "priciest_routes", "route_fares",
    "top_route_labeled", "trips_by_hour", "tips_by_payment_type", "union_trip_feeds", "monthly_counts_by_dataset",
    "stray_rows_by_file", "feed_coverage", "base_activity_by_month", "duplicate_rows_by_file", "null_profile",
    "unmatched_zone_ids", "zone_name_collisions", "dropoff_before_pickup_by_file", "negative_amounts_by_file",
    "trip_duration_profile", "zone_pair_speed",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def no_auto_broadcast(spark):
    """Only joins the code marks for broadcast may broadcast, whatever the table sizes."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_no_python_and_never_sort_merge(spark, no_auto_broadcast, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ["priciest_routes", "route_fares", "destination_counts", "popular_destinations"])
def test_zone_lookups_are_broadcast(spark, no_auto_broadcast, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_day_filter_reaches_the_scan_and_columns_are_pruned(spark):
    plan = plan_of(jobs.trips_on_day(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2021-01-15T00:00)" in plan
    assert "LessThan(tpep_pickup_datetime,2021-01-16T00:00)" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in plan


def test_route_reports_aggregate_before_naming(spark, no_auto_broadcast):
    plan = plan_of(jobs.priciest_routes(spark, data_dir("sf0.01")))
    # The first aggregate (on zone ids) comes before the first join in the plan's node list.
    nodes = [line for line in plan.splitlines() if line.startswith("(")]
    first_agg = next(i for i, line in enumerate(nodes) if "HashAggregate" in line)
    first_join = next(i for i, line in enumerate(nodes) if "BroadcastHashJoin" in line)
    assert first_agg < first_join


def test_lake_reads_prune_partitions(spark, work_dir):
    df = spark.range(40).select(
        F.col("id"), (F.lit(2019) + F.col("id") % 2).alias("src_year"), (F.col("id") % 12 + 1).alias("src_month")
    )
    path = write_lake(df, work_dir, "demo")
    assert os.path.isdir(os.path.join(path, "src_year=2019", "src_month=1"))
    plan = plan_of(read_lake(spark, path).where("src_year = 2020 AND src_month = 2"))
    assert "PartitionFilters: [isnotnull(src_year" in plan


def test_day_filter_also_uses_a_date_column_when_present(spark, work_dir):
    import datetime as dt

    from farebox.plans import trips

    path = os.path.join(work_dir, "curated.parquet")
    spark.createDataFrame(
        [(dt.datetime(2021, 1, 15, 1), dt.date(2021, 1, 15)), (dt.datetime(2021, 1, 16, 1), dt.date(2021, 1, 16))],
        "tpep_pickup_datetime timestamp_ntz, pickup_date date",
    ).write.parquet(path)
    df = trips.trips_on_day(spark.read.parquet(path), "2021-01-15")
    assert "EqualTo(pickup_date,2021-01-15)" in plan_of(df)
    assert df.first().trip_count == 1


def test_a_month_filter_on_a_feed_reads_only_that_files_splits(spark, work_dir):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from farebox.plans.loads import month_rows
    from farebox.sources.tables import read_feed

    for m in range(1, 13):
        pq.write_table(pa.table({"x": pa.array(range(1000), pa.int64())}),
                       os.path.join(work_dir, f"yellow_tripdata_2019-{m:02d}.parquet"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    spark.conf.set("spark.sql.files.openCostInBytes", "1024")
    try:
        whole = spark.read.parquet(work_dir).rdd.getNumPartitions()
        one_file = spark.read.parquet(os.path.join(work_dir, "yellow_tripdata_2019-03.parquet")).rdd.getNumPartitions()
        month = month_rows(read_feed(spark, work_dir), "2019-03")
        assert month.rdd.getNumPartitions() == one_file < whole
        assert month.count() == 1000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")

"""Refreshing changed files, the checked trip warehouse and tip predictions, on small rows made for the tests."""

from __future__ import annotations

import glob
import os

import pytest
from helpers import data_dir, duck_for, rows_of, sql_rows
from pyspark.sql import functions as F

from farebox import jobs
from farebox.operators.copies import COPIES_AT_ONCE
from farebox.plans.loads import add_trip_file
from farebox.plans.refresh import read_loads, read_refreshed, refresh_changed_files
from farebox.plans.tips import predict_tips
from farebox.plans.warehouse import CHECKED_TRIPS_SQL, mark_repeats
from farebox.session import new_table_name


def put(df, path):
    """Writes ``df`` as one Parquet file under a name that may exist."""
    df.coalesce(1).write.mode("overwrite").parquet(f"{path}.folder")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    os.replace(glob.glob(f"{path}.folder/part-*")[0], path)


def test_only_changed_files_are_loaded_again(spark, work_dir):
    source, table = f"{work_dir}/the source", f"{work_dir}/table"
    put(spark.range(3).selectExpr("id", "0L as total"), f"{source}/a.parquet")
    put(spark.range(2).selectExpr("id", "5L as total"), f"{source}/b.parquet")
    assert refresh_changed_files(spark, source, table) == ["a.parquet", "b.parquet"]
    assert refresh_changed_files(spark, source, table) == []
    kept = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table}/rows/*b.parquet/*")}
    put(spark.range(4).selectExpr("id", "id + 0.5D as total", "'n' as note"), f"{source}/a.parquet")  # other rows, type and columns
    put(spark.range(1).selectExpr("id", "7L as total"), f"{source}/c.parquet")
    assert refresh_changed_files(spark, source, table) == ["a.parquet", "c.parquet"]
    rows = read_refreshed(spark, table).select("total", "note", "load_run").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(i + 0.5, "n", 2) for i in range(4)] + [(5.0, None, 1)] * 2 + [(7.0, None, 2)], key=str)
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table}/**", recursive=True)}
    assert kept.items() <= files.items()
    assert refresh_changed_files(spark, source, table) == []
    assert files == {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table}/**", recursive=True)}


def test_a_file_without_rows_stops_the_refresh(spark, work_dir):
    put(spark.range(3), f"{work_dir}/in/a.parquet")
    refresh_changed_files(spark, f"{work_dir}/in", f"{work_dir}/table")
    put(spark.range(0), f"{work_dir}/in/a.parquet")
    put(spark.range(5), f"{work_dir}/in/b.parquet")
    with pytest.raises(ValueError, match="a.parquet"):
        refresh_changed_files(spark, f"{work_dir}/in", f"{work_dir}/table")
    assert read_refreshed(spark, f"{work_dir}/table").count() == 3 and read_loads(spark, f"{work_dir}/table").count() == 1


def test_a_table_outlives_changes_of_its_feed(spark, work_dir):
    name = new_table_name("lasting")
    for i, columns in enumerate(["0L as toll, 'Y' as flag", "1.25D as toll, 'N' as flag", "2L as toll, 1.5D as fee"]):
        put(spark.range(1).selectExpr(columns.split(",")[0], columns.split(",")[1]), f"{work_dir}/in/{i}.parquet")
        add_trip_file(spark, f"{work_dir}/in/{i}.parquet", name)
    expected = [(0.0, "Y", None), (1.25, "N", None), (2.0, None, 1.5)]
    assert sorted(map(tuple, spark.table(name).collect())) == expected
    put(spark.range(1).selectExpr("'free' as toll"), f"{work_dir}/in/bad.parquet")
    with pytest.raises(TypeError, match="toll"):
        add_trip_file(spark, f"{work_dir}/in/bad.parquet", name)
    assert sorted(map(tuple, spark.table(name).collect())) == expected


def test_one_copy_of_each_row_stays(spark):
    many = 2 * COPIES_AT_ONCE + 3
    rows = spark.range(many).selectExpr("1 as a", "double('nan') as b", "'f2' as src_file").unionAll(
        spark.sql("select * from values (1, double('nan'), 'f1'), (1, double('nan'), 'f1'), (null, 0D, 'f3'), (null, 0D, 'f3'), (2, 0D, 'f3') t(a, b, f)"))
    got = mark_repeats(rows).groupBy("a", "src_file", "repeat").count().collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, "f1", False, 1), (1, "f1", True, 1), (1, "f2", True, many), (2, "f3", False, 1), (None, "f3", False, 1), (None, "f3", True, 1)], key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_warehouse_and_quarantine_match_reference_sql(spark, folder):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    warehouse, quarantine = new_table_name("warehouse"), new_table_name("quarantine")
    for _ in range(2):  # a rerun gives the same tables
        both = jobs.build_trip_warehouse(spark, path, warehouse, quarantine)
    assert rows_of(both) == sql_rows(duck_for(path), CHECKED_TRIPS_SQL)
    assert spark.table(warehouse).where(F.size("faults") > 0).isEmpty() and spark.table(quarantine).where(F.size("faults") == 0).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_tips_are_predicted_from_what_is_known_before(spark, folder):
    trips = spark.read.parquet(os.path.join(data_dir(folder), "yellow_trips.parquet"))
    holes = trips.limit(3).withColumns({"tpep_pickup_datetime": F.expr("timestamp_ntz'2020-05-05 10:00:00'"), "payment_type": F.lit(1).cast("bigint"),
                                        "fare_amount": F.lit(float("nan")), "trip_distance": F.lit(None).cast("double"), "tpep_dropoff_datetime": F.lit(None).cast("timestamp_ntz")})
    trips = trips.unionAll(holes)
    got = predict_tips(trips).cache()
    later = trips.where("payment_type = 1 and tpep_pickup_datetime >= '2020-01-01'")
    assert got.count() == later.count() and got.where("predicted_tip is null or isnan(predicted_tip)").isEmpty()
    mean = trips.where("payment_type = 1 and tpep_pickup_datetime < '2020-01-01'").agg(F.avg("tip_amount")).first()[0]
    error, plain = got.agg(F.avg(F.abs(F.col("tip_amount") - F.col("predicted_tip"))), F.avg(F.abs(F.col("tip_amount") - mean))).first()
    assert error <= 0.75 * plain
    late = F.col("tpep_pickup_datetime") >= "2020-01-01"
    changed = trips.withColumns({c: F.when(late, F.lit(99.0)).otherwise(F.col(c)) for c in ("tip_amount", "total_amount")})
    again = predict_tips(changed)
    keys = ["tpep_pickup_datetime", "PULocationID", "fare_amount", "trip_distance"]
    sums = [df.groupBy(keys).agg(F.round(F.sum("predicted_tip"), 6).alias("p")) for df in (got, again)]
    assert sums[0].exceptAll(sums[1]).isEmpty()
    with pytest.raises(ValueError, match="1999"):
        predict_tips(trips, "1999-01-01")

"""Loads when files differ, break, are missing or arrive twice."""

from __future__ import annotations

import glob
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farebox.operators.filters import filter_day
from farebox.operators.index import with_row_index
from farebox.plans.downloads import catch_up_months, load_from_urls
from farebox.plans.lake import backfill, publish_zones_external
from farebox.plans.loads import load_trips, load_trips_from_csv
from farebox.session import new_table_name
from farebox.sinks.files import parquet_to_csv, read_lake
from farebox.sinks.tables import CatalogTable, LakePath, append_table, overwrite_partitions, register_parquet_table, replace_table
from farebox.sources.csv import scan_csv
from farebox.sources.fetch import SourceSpec, fetch_files, month_manifest
from farebox.streaming.files import ingest_new_files

# A failed task reaches Python as either of these.
JOB_FAILED = (PySparkException, Py4JJavaError)


def one_file(df, path):
    """Writes ``df`` as one Parquet file named ``path``."""
    df.coalesce(1).write.parquet(f"{path}.folder")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    os.link(glob.glob(f"{path}.folder/part-*")[0], path)
    return path


def test_load_keeps_a_column_that_only_later_files_have(spark, work_dir):
    a = one_file(spark.range(3).selectExpr("id", "id * 2 as n"), f"{work_dir}/in/a.parquet")
    b = one_file(spark.range(3, 5).selectExpr("id", "id * 2 as n", "'x' as note"), f"{work_dir}/in/b.parquet")
    got = load_trips(spark, [a, b], new_table_name("added")).orderBy("index").collect()
    assert [(r["index"], r.id, r.note) for r in got] == [(0, 0, None), (1, 1, None), (2, 2, None), (3, 3, "x"), (4, 4, "x")]


def test_load_widens_types_that_differ_between_files(spark, work_dir):
    a = one_file(spark.range(3).selectExpr("id as zone"), f"{work_dir}/in/a.parquet")
    b = one_file(spark.range(2).selectExpr("id + 0.5D as zone"), f"{work_dir}/in/b.parquet")
    got = load_trips(spark, [b, a], new_table_name("widened")).orderBy("index").collect()
    assert [tuple(r) for r in got] == [(0, 0.0), (1, 1.0), (2, 2.0), (3, 0.5), (4, 1.5)]


@pytest.mark.parametrize("kind", ["managed", "path", "folder"])
def test_a_damaged_file_leaves_the_old_table(spark, work_dir, kind):
    name = new_table_name("kept")
    target = {"managed": name, "path": CatalogTable(name, f"{work_dir}/table"), "folder": LakePath(f"{work_dir}/table")}[kind]
    good = one_file(spark.range(5).selectExpr("id"), f"{work_dir}/in/good.parquet")
    load_trips(spark, good, target)
    bad = one_file(spark.range(20000).selectExpr("id", "uuid() as text"), f"{work_dir}/bad/bad.parquet")
    with open(bad, "r+b") as f:  # the footer stays whole, the data pages don't
        f.seek(100)
        f.write(b"\xff" * 50_000)
    with pytest.raises(JOB_FAILED):
        load_trips(spark, bad, target)
    again = read_lake(spark, target.path) if kind == "folder" else spark.table(name)
    assert sorted(r.id for r in again.collect()) == list(range(5))


def test_index_is_gapless_when_splits_are_merged(spark, work_dir):
    for i in range(6):
        one_file(spark.range(i * 1000, i * 1000 + 1000), f"{work_dir}/in/{i}.parquet")
    spark.conf.set("spark.sql.files.maxPartitionNum", "2")
    try:
        got = with_row_index(spark.read.parquet(f"{work_dir}/in/*.parquet"))
        assert got.where("index = id").count() == 6000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionNum")


def test_ordered_index_is_gapless_on_many_wide_rows(spark):
    df = spark.range(400_000).selectExpr("pmod(xxhash64(id), 1000) as k", "repeat('x', 40) as wide", "id")
    got = with_row_index(df.repartition(7), order_by=["k"])
    assert got.agg(F.count_distinct("index"), F.min("index"), F.max("index")).first()[:] == (400_000, 0, 399_999)


def feed(spark, folder, month, columns):
    one_file(spark.range(4).selectExpr(*columns), f"{folder}/fhv_tripdata_{month}.parquet")


def test_lake_is_readable_after_months_of_other_types_landed(spark, work_dir):
    feed(spark, f"{work_dir}/in", "2019-01", ["id as zone"])
    feed(spark, f"{work_dir}/in", "2019-02", ["id + 0.5D as zone", "'x' as note"])
    specs = [SourceSpec("fhv", f"file://{work_dir}/in", "fhv_tripdata")]
    for month in ("2019-01", "2019-02", "2019-02"):
        backfill(spark, month_manifest(spark, specs, month, month), f"{work_dir}/lake").collect()
    rows = read_lake(spark, f"{work_dir}/lake/raw/fhv").select("src_month", "zone", "note").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == [(1, float(i), None) for i in range(4)] + [(2, i + 0.5, "x") for i in range(4)]


def test_appends_and_partition_writes_add_new_columns(spark):
    name = new_table_name("grown")
    replace_table(spark.range(2).selectExpr("id", "1 as m"), name)
    append_table(spark.range(1).selectExpr("id", "1 as m", "'fee' as airport_fee"), name)
    append_table(spark.range(1).selectExpr("id + 9 as id"), name)

    assert spark.table(name).where("airport_fee = 'fee'").count() == 1 and spark.table(name).where("m is null").count() == 1
    parts = new_table_name("months")
    overwrite_partitions(spark.range(2).selectExpr("id", "1 as m"), parts, ["m"])
    overwrite_partitions(spark.range(1).selectExpr("id", "2 as m", "'n' as note"), parts, ["m"])
    overwrite_partitions(spark.range(3).selectExpr("id", "1 as m", "'o' as note"), parts, ["m"])
    assert sorted((r.m, r.id, r.note) for r in spark.table(parts).collect()) == [(1, 0, "o"), (1, 1, "o"), (1, 2, "o"), (2, 0, "n")]


def test_every_missing_file_is_named(spark, work_dir):
    manifest = spark.createDataFrame([(f"file://{work_dir}/no{i:02d}", f"k{i}") for i in range(30)], "url string, key string")
    with pytest.raises(RuntimeError) as error:
        fetch_files(spark, manifest, f"{work_dir}/out")
    assert "30 file(s)" in str(error.value) and all(f"no{i:02d}" in str(error.value) for i in range(30))


def test_ingest_counts_all_batches(spark, work_dir):
    spark.range(50).repartition(5).write.parquet(f"{work_dir}/in")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        run = lambda: ingest_new_files(spark, f"{work_dir}/in", "id bigint", f"{work_dir}/out", f"{work_dir}/cp", max_files_per_batch=1)
        assert (run(), run()) == (50, 0)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")


def test_day_filter_on_a_dropoff_ignores_the_pickup_date(spark):
    df = spark.sql("select timestamp_ntz'2021-01-15 00:10:00' as dropoff, date'2021-01-14' as pickup_date")
    assert filter_day(df, "dropoff", "2021-01-15").count() == 1
    assert filter_day(df, "dropoff", "2021-01-15", "pickup_date").count() == 0


@pytest.mark.parametrize("line", ["2,3.5", "1,2.5,2021-01-01 00:00:00,9", "1,12f,2021-01-01 00:00:00", "1,0x1p3,2021-01-01 00:00:00",
                                  "1,1,2021-01-01 00:00:00+05:00", "1,1,2019", "1,1,2021-01-01 00:00:00.1234567", "1.5,1,2021-01-01 00:00:00"])
def test_text_that_does_not_fit_fails_the_load(spark, work_dir, line):
    from pyspark.sql import types as T

    types = {"id": T.LongType(), "miles": T.DoubleType(), "at": T.TimestampNTZType()}
    path = f"{work_dir}/trips.csv"
    with open(path, "w") as f:
        f.write("id,miles,at\n9007199254740993, 1.5e0 ,2021-01-01T00:00:00.25\n")
    assert load_trips_from_csv(spark, path, new_table_name("typed"), types).first().id == 9007199254740993
    with open(path, "a") as f:
        f.write(line + "\n")
    with pytest.raises(JOB_FAILED):
        load_trips_from_csv(spark, path, new_table_name("typed"), types)


def test_zones_published_from_another_file_name_replace_the_first(spark, work_dir):
    table = f"{new_table_name('lookup')}.zones"
    for name, zone in (("first.csv", "A"), ("second.csv", "B")):
        with open(f"{work_dir}/{name}", "w") as f:
            f.write(f"LocationID,Zone\n1,{zone}\n")
        got = publish_zones_external(spark, f"{work_dir}/{name}", f"{work_dir}/lake", table)
    assert [tuple(r) for r in got.collect()] == [(1, "B")]


def test_a_managed_table_is_not_replaced_by_a_definition(spark, work_dir):
    name = new_table_name("own")
    spark.range(3).write.saveAsTable(name)
    spark.range(1).write.parquet(f"{work_dir}/other")
    with pytest.raises(ValueError, match="managed"):
        register_parquet_table(spark, name, f"{work_dir}/other")
    assert spark.table(name).count() == 3


def test_csv_keeps_empty_text_apart_from_null(spark, work_dir):
    spark.sql("select * from values (1, ''), (2, null), (3, 'x') t(id, s)").write.parquet(f"{work_dir}/in")
    parquet_to_csv(spark, f"{work_dir}/in", f"{work_dir}/csv")
    back = scan_csv(spark, f"{work_dir}/csv", schema="id int, s string", null_text="\x00")
    assert dict(back.collect()) == {1: "", 2: None, 3: "x"}


def test_loads_from_urls_and_months(spark, work_dir):
    for month, n in (("2021-01", 3), ("2021-02", 2)):
        one_file(spark.range(n), f"{work_dir}/in/yellow_tripdata_{month}.parquet")
    with open(f"{work_dir}/zones.csv", "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n1,X,Y,Z\n")
    base, trips, zones = f"file://{work_dir}", new_table_name("url_trips"), new_table_name("url_zones")
    urls = [f"{base}/in/yellow_tripdata_2021-0{m}.parquet" for m in (1, 2)]
    for _ in range(2):
        got = {r.table_name: (r.rows, r.column_names) for r in load_from_urls(spark, urls, f"{base}/zones.csv", trips, zones).collect()}
        assert got == {trips: (5, ["index", "id"]), zones: (1, ["index", "locationid", "borough", "zone", "service_zone"])}
    with pytest.raises(RuntimeError, match="(?s)gone.*nor.csv|nor.csv.*gone"):
        load_from_urls(spark, [*urls, f"{base}/gone.parquet"], f"{base}/nor.csv", trips, zones)
    assert spark.table(trips).count() == 5

    database = new_table_name("months")
    spark.sql(f"CREATE DATABASE {database}")
    rows = catch_up_months(spark, f"{base}/in", "2021-01", "2021-02", database).collect()
    assert sorted(map(tuple, rows)) == [(f"yellow_taxi_2021_0{m}", i, i) for m, n in ((1, 3), (2, 2)) for i in range(n)]
    with pytest.raises(RuntimeError, match="2021-03"):
        catch_up_months(spark, f"{base}/in", "2021-02", "2021-03", database)

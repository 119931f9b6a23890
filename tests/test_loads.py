"""Load jobs: round trips, reruns, month replacement and failures, on rows the tests write."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import data_dir, duck_for, rows_of, sql_rows
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farebox import jobs
from farebox.plans import loads
from farebox.sinks.files import csv_to_parquet, parquet_to_csv
from farebox.sinks.tables import CatalogTable, LakePath, create_empty_table, read_target
from farebox.session import new_table_name
from farebox.sources.csv import scan_csv

D = dt.datetime
SCHEMA = (
    "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "PULocationID long, DOLocationID long, tip_amount double, total_amount double, src_file string"
)


def _trip(month: str, day: int, total: float, file_month: str | None = None):
    y, m = int(month[:4]), int(month[5:])
    ts = D(y, m, day, 8, 30, 15, 123456)
    return (1, ts, ts + dt.timedelta(minutes=9), 7, 9, 1.25, total, f"yellow_tripdata_{file_month or month}.parquet")


@pytest.fixture()
def feed(spark):
    # Made-up monthly trips for the test: one late row sits in the next month's file and
    # one row is repeated exactly.
    rows = [
        _trip("2019-01", 3, 10.0),
        _trip("2019-01", 3, 10.0),
        _trip("2019-01", 31, 11.5, file_month="2019-02"),
        _trip("2019-02", 5, 12.0),
        _trip("2019-03", 9, 13.0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_load_trips_index_follows_files_and_rerun_replaces(spark, work_dir):
    src = os.path.join(work_dir, "src")
    os.makedirs(src)
    for i, n in enumerate([30, 5, 17]):
        pq.write_table(pa.table({"k": list(range(i * 100, i * 100 + n))}), os.path.join(src, f"m{i}.parquet"))
    target = CatalogTable(new_table_name("trips"), os.path.join(work_dir, "table"))
    first = rows_of(loads.load_trips(spark, src, target, timestamp_columns=()))
    again = rows_of(loads.load_trips(spark, src, target, timestamp_columns=()))
    expected = [(i, k) for i, k in enumerate([*range(0, 30), *range(100, 105), *range(200, 217)])]
    assert first == again == expected


def test_load_trips_missing_source_leaves_target(spark, work_dir):
    target = CatalogTable(new_table_name("trips"), os.path.join(work_dir, "table"))
    spark.createDataFrame([(1,)], "k long").write.option("path", target.path).saveAsTable(target.name)
    with pytest.raises(PySparkException):
        loads.load_trips(spark, os.path.join(work_dir, "nothing-here"), target)
    assert spark.table(target.name).count() == 1


@pytest.mark.parametrize("kind", ["path", "catalog"])
def test_load_month_replaces_only_its_month(spark, work_dir, feed, kind):
    target = LakePath(os.path.join(work_dir, "lake")) if kind == "path" else CatalogTable(
        new_table_name("months"), os.path.join(work_dir, "table")
    )
    for period in ("2019-01", "2019-02", "2019-03"):
        loads.load_month(feed, target, period)
    loads.load_month(feed, target, "2019-02")
    loads.load_month(feed, target, "2019-02")
    back = read_target(spark, target)
    assert back.count() == feed.count()
    per_month = {(r.src_year, r.src_month): r["count"] for r in back.groupBy("src_year", "src_month").count().collect()}
    assert per_month == {(2019, 1): 2, (2019, 2): 2, (2019, 3): 1}
    late = back.where(F.col("tpep_pickup_datetime") < F.lit("2019-02-01").cast("timestamp_ntz"))
    assert sorted((r.src_month for r in late.collect())) == [1, 1, 2]
    with pytest.raises(FileNotFoundError):
        loads.load_month(feed, target, "2019-04")
    assert read_target(spark, target).count() == feed.count()


def test_append_trips_never_deduplicates(spark, work_dir, feed):
    target = CatalogTable(new_table_name("appended"), os.path.join(work_dir, "table"))
    create_empty_table(feed, target)
    assert read_target(spark, target).count() == 0
    loads.append_trips(feed, target)
    loads.append_trips(feed.where("src_file = 'yellow_tripdata_2019-01.parquet'"), target)
    assert read_target(spark, target).count() == feed.count() + 2


def test_load_month_tables_index_restarts(spark, feed):
    database = new_table_name("months_db")
    spark.sql(f"CREATE DATABASE {database}")
    counts = {r.table_name: r.rows for r in loads.load_month_tables(feed, database).collect()}
    assert counts == {"yellow_taxi_2019_01": 2, "yellow_taxi_2019_02": 2, "yellow_taxi_2019_03": 1}
    feb = spark.table(f"{database}.yellow_taxi_2019_02")
    assert sorted(r["index"] for r in feb.collect()) == [0, 1]


def test_curate_trips_rewrites_only_loaded_periods(spark, work_dir, feed):
    zones = spark.createDataFrame(
        [(7, "Eastmere", "Copper Reach", "Outer Zone"), (9, "Unknown", "NA", None)],
        "LocationID long, Borough string, Zone string, service_zone string",
    )
    target = LakePath(os.path.join(work_dir, "curated"))
    loads.curate_trips(feed, zones, target)
    loads.curate_trips(feed.where("src_file = 'yellow_tripdata_2019-03.parquet'"), zones, target)
    back = read_target(spark, target)
    assert back.count() == feed.count()
    row = back.where("src_month = 3").first()
    assert (row.pickup_date, row.pickup_zone, row.pickup_borough, row.dropoff_zone, row.dropoff_borough) == (
        dt.date(2019, 3, 9), "Copper Reach", "Eastmere", None, "Unknown",
    )


# Made-up CSV export for the test: null tokens, padded fields, leading zeros, 'T' separators
# and six fraction digits.
TEXT_CSV = """VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,PULocationID,total_amount,store_and_fwd_flag,src_file
1,2019-01-01 00:03:40,2019-01-01 00:09:00.000001,09,10.5,N,yellow_tripdata_2019-01.parquet
NA,2019-01-01T01:00:00.123456, 2019-01-01 01:10:00 ,#N/A,nan, N ,yellow_tripdata_2019-01.parquet
null,2019-01-02 00:00:00,,-1.#IND,None,"a ""quoted"", text",yellow_tripdata_2019-01.parquet
"""


def test_load_trips_from_csv_types_text(spark, work_dir):
    path = os.path.join(work_dir, "export.csv")
    with open(path, "w") as f:
        f.write(TEXT_CSV)
    target = CatalogTable(new_table_name("typed"), os.path.join(work_dir, "table"))
    back = loads.load_trips_from_csv(spark, path, target)
    assert dict(back.dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"
    got = [tuple(r) for r in back.orderBy("index").collect()]
    assert got == [
        (0, 1, D(2019, 1, 1, 0, 3, 40), D(2019, 1, 1, 0, 9, 0, 1), 9, 10.5, "N", "yellow_tripdata_2019-01.parquet"),
        (1, None, D(2019, 1, 1, 1, 0, 0, 123456), D(2019, 1, 1, 1, 10), None, None, " N ", "yellow_tripdata_2019-01.parquet"),
        (2, None, D(2019, 1, 2), None, None, None, 'a "quoted", text', "yellow_tripdata_2019-01.parquet"),
    ]


def test_load_trips_from_csv_fails_on_bad_timestamp(spark, work_dir):
    path = os.path.join(work_dir, "bad.csv")
    with open(path, "w") as f:
        f.write("VendorID,tpep_pickup_datetime\n1,yesterday noon\n")
    target = CatalogTable(new_table_name("typed"), os.path.join(work_dir, "table"))
    with pytest.raises(PySparkException):
        loads.load_trips_from_csv(spark, path, target)


# Made-up zone lookup for the test: a name reading as missing (NA), one that does not (NV),
# a trailing space, an apostrophe and a non-ASCII letter.
ZONES_CSV = """LocationID,Borough,Zone,service_zone
1,Eastmere,Café Quarter,Core Zone
2,Eastmere,Saint Ann's Yard,
3,Westvale,Marlow Basin ,Outer Zone
264,Unknown,NV,N/A
265,Unknown,NA,
"""


def test_load_zones_lowercases_and_reads_tokens(spark, work_dir):
    path = os.path.join(work_dir, "zones.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(ZONES_CSV)
    target = CatalogTable(new_table_name("zones"), os.path.join(work_dir, "table"))
    lake = os.path.join(work_dir, "lake")
    back = loads.load_zones(spark, path, target, lake_root=lake)
    assert back.columns == ["index", "locationid", "borough", "zone", "service_zone"]
    got = [tuple(r) for r in back.orderBy("index").collect()]
    assert got == [
        (0, 1, "Eastmere", "Café Quarter", "Core Zone"),
        (1, 2, "Eastmere", "Saint Ann's Yard", None),
        (2, 3, "Westvale", "Marlow Basin ", "Outer Zone"),
        (3, 264, "Unknown", "NV", None),
        (4, 265, "Unknown", None, None),
    ]
    with open(os.path.join(lake, "raw", "zones.csv"), encoding="utf-8") as f:
        assert f.read() == ZONES_CSV


def test_load_zones_fails_on_colliding_headers(spark, work_dir):
    path = os.path.join(work_dir, "zones.csv")
    with open(path, "w") as f:
        f.write("LocationID,Zone,zone\n1,a,b\n")
    with pytest.raises(ValueError):
        loads.load_zones(spark, path, CatalogTable(new_table_name("zones")))


def test_csv_to_parquet_detects_types_and_refuses_other_suffixes(spark, work_dir):
    src = os.path.join(work_dir, "zones.csv")
    with open(src, "w", encoding="utf-8") as f:
        f.write(ZONES_CSV)
    dst = os.path.join(work_dir, "zones.parquet")
    csv_to_parquet(spark, src, dst)
    back = spark.read.parquet(dst)
    assert dict(back.dtypes) == {"LocationID": "bigint", "Borough": "string", "Zone": "string", "service_zone": "string"}
    assert back.where("LocationID = 3").first().Zone == "Marlow Basin "
    assert back.where("LocationID = 265").first().Zone == "NA"
    txt = os.path.join(work_dir, "zones.txt")
    with open(txt, "w") as f:
        f.write(ZONES_CSV)
    with pytest.raises(ValueError):
        csv_to_parquet(spark, txt, os.path.join(work_dir, "never"))
    assert not os.path.exists(os.path.join(work_dir, "never"))


def test_parquet_to_csv_round_trip_keeps_every_value(spark, work_dir):
    # Made-up rows for the test: microseconds, awkward text and doubles that print long.
    rows = [
        (1, D(2019, 1, 1, 0, 0, 0, 1), 0.1 + 0.2, 'comma, "quote"\nnewline', None),
        (None, D(2019, 1, 1), 1e-7, "  padded  ", "x"),
        (3, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "a long, ts timestamp_ntz, d double, s string, t string")
    src, dst = os.path.join(work_dir, "src.parquet"), os.path.join(work_dir, "out_csv")
    df.write.parquet(src)
    parquet_to_csv(spark, src, dst)
    back = scan_csv(spark, dst, schema=df.schema, multiline=True)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    header = open([os.path.join(dst, f) for f in os.listdir(dst) if f.endswith(".csv")][0]).readline().strip()
    assert header == "a,ts,d,s,t"


def test_csv_files_stay_small_however_many_rows_a_task_has(spark, work_dir):
    df = spark.range(0, 1_200_000, 1, 1).selectExpr("id", "if(id % 400000 = 7, 'two\nlines', null) as s")
    df.write.parquet(f"{work_dir}/in")
    parquet_to_csv(spark, f"{work_dir}/in", f"{work_dir}/csv")
    back = scan_csv(spark, f"{work_dir}/csv", schema=df.schema, multiline=True)
    per_file = [r["count"] for r in back.groupBy("_metadata.file_path").count().collect()]
    assert max(per_file) <= 500_000 and sum(per_file) == 1_200_000
    assert back.exceptAll(df).count() == 0

LOAD_SQL = {
    "curate_trips": loads.CURATED_TRIPS_SQL,
    "append_trips": loads.APPENDED_TRIPS_SQL,
    "load_month": loads.TRIPS_BY_SOURCE_MONTH_SQL,
    "load_month_tables": loads.MONTH_TABLE_ROWS_SQL,
    "publish_external": loads.TRIPS_BY_SOURCE_MONTH_SQL,
    "parquet_to_csv": "SELECT * FROM yellow_trips",
}


@pytest.mark.parametrize("name", sorted(LOAD_SQL))
def test_load_job_matches_reference_sql(spark, name):
    tables = data_dir("sf0.01")
    assert rows_of(getattr(jobs, name)(spark, tables)) == sql_rows(duck_for(tables), LOAD_SQL[name])


def test_load_trips_job_index_is_file_position(spark):
    tables = data_dir("sf0.01")
    back = jobs.load_trips(spark, tables)
    expected = spark.read.parquet(f"{tables}/yellow_trips.parquet").select(
        F.col("_metadata.row_index").alias("index"), "*"
    )
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_scan_table_reads_catalog_tables(spark, work_dir):
    from farebox.sources.catalog import scan_table

    target = CatalogTable(new_table_name("scanned"), os.path.join(work_dir, "table"))
    spark.createDataFrame([(1, "a")], "k long, v string").write.option("path", target.path).saveAsTable(target.name)
    assert [tuple(r) for r in scan_table(spark, target).collect()] == [(1, "a")]
    assert [tuple(r) for r in scan_table(spark, target.name).collect()] == [(1, "a")]


def test_command_line_loader_into_the_catalog(spark, work_dir, capsys):
    from farebox import cli

    trips = os.path.join(work_dir, "trips.parquet")
    spark.createDataFrame([_trip("2019-01", 3, 10.0)], SCHEMA).write.parquet(trips)
    zones = os.path.join(work_dir, "zones.csv")
    with open(zones, "w", encoding="utf-8") as f:
        f.write(ZONES_CSV)
    database = new_table_name("cli_db")
    cli.main(["--trips", trips, "--zones", zones, "--database", database])
    out = sorted(capsys.readouterr().out.split("\n"))
    assert [line for line in out if line] == ["yellow_taxi_trips 1", "zones 5"]
    assert spark.table(f"{database}.yellow_taxi_trips").columns[0] == "index"
    args = cli.parse_args(["--trips", trips, "--zones", zones, "--jdbc-url", "jdbc:postgresql://h/db", "--user", "u"])
    trips_target, zones_target = cli.targets(args)
    assert (trips_target.table, zones_target.table, trips_target.properties["batchsize"]) == (
        "yellow_taxi_trips", "zones", "100000")


def test_load_trips_with_a_corrupt_file_leaves_target(spark, work_dir):
    src = os.path.join(work_dir, "src")
    os.makedirs(src)
    pq.write_table(pa.table({"k": [1, 2]}), os.path.join(src, "a.parquet"))
    # Made-up damage for the test: a file that ends without a Parquet footer.
    with open(os.path.join(src, "b.parquet"), "wb") as f:
        f.write(b"PAR1 not really parquet")
    target = CatalogTable(new_table_name("trips"), os.path.join(work_dir, "table"))
    spark.createDataFrame([(7,)], "k long").write.option("path", target.path).saveAsTable(target.name)
    with pytest.raises(Exception):
        loads.load_trips(spark, [os.path.join(src, "a.parquet"), os.path.join(src, "b.parquet")], target,
                         timestamp_columns=())
    assert [r.k for r in spark.table(target.name).collect()] == [7]

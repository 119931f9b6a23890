"""Manifests, fetching, the partitioned lake, external tables and file streams."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebox import jobs
from farebox.plans import lake
from farebox.session import new_table_name
from farebox.sources.fetch import SourceSpec, fetch_files, month_manifest
from farebox.streaming import ingest_new_files, monthly_counts_stream, read_ingested, read_monthly_counts

D = dt.datetime


def _month_file(folder: str, dataset: str, period: str, rows: int, zone_type=pa.int64(), extra: bool = False) -> str:
    y, m = int(period[:4]), int(period[5:])
    path = os.path.join(folder, f"{dataset}_tripdata_{period}.parquet")
    cols = {
        "pickup_datetime": pa.array([D(y, m, 1 + i % 27, 10) for i in range(rows)], pa.timestamp("us")),
        "PUlocationID": pa.array([i % 5 for i in range(rows)], pa.int64()).cast(zone_type),
    }
    if extra:
        cols["note"] = pa.array(["x"] * rows)
    pq.write_table(pa.table(cols), path)
    return path


def test_month_manifest_builds_each_dataset_from_its_own_spec(spark):
    specs = [SourceSpec("yellow", "https://host/trip-data", "yellow_tripdata"),
             SourceSpec("fhv", "https://host/trip-data/", "fhv_tripdata")]
    m = month_manifest(spark, specs, "2019-01", "2020-12")
    assert m.count() == 48
    fhv = {r.url for r in m.where("dataset = 'fhv'").collect()}
    assert "https://host/trip-data/fhv_tripdata_2020-12.parquet" in fhv
    assert not any("yellow" in u for u in fhv)
    row = m.where("dataset = 'yellow' AND period = DATE'2019-03-01'").first()
    assert (row.file_name, row.key, row.table_name) == (
        "yellow_tripdata_2019-03.parquet", "yellow/2019/yellow_tripdata_2019-03.parquet", "yellow_taxi_2019_03")


def test_fetch_files_copies_bytes_and_fails_on_missing(spark, work_dir):
    src = os.path.join(work_dir, "src")
    os.makedirs(src)
    paths = [_month_file(src, "green", p, 20) for p in ("2019-01", "2019-02")]
    manifest = spark.createDataFrame(
        [(f"file://{p}", f"green/{os.path.basename(p)}") for p in paths], "url string, key string")
    out = os.path.join(work_dir, "copies")
    got = {r.url: r for r in fetch_files(spark, manifest, out).collect()}
    for p in paths:
        row = got[f"file://{p}"]
        assert row.status == "ok" and row.bytes == os.path.getsize(p)
        assert open(row.path, "rb").read() == open(p, "rb").read()
    missing = manifest.union(spark.createDataFrame([(f"file://{src}/nope.parquet", "green/nope.parquet")], manifest.schema))
    with pytest.raises(RuntimeError, match="nope.parquet"):
        fetch_files(spark, missing, out)
    rows = {r.url: r for r in fetch_files(spark, missing, out, allow_failures=True).collect()}
    assert rows[f"file://{src}/nope.parquet"].status == "failed" and rows[f"file://{src}/nope.parquet"].bytes is None


def test_read_drifted_months_widens_and_fills(spark, work_dir):
    a = _month_file(work_dir, "fhv", "2019-01", 3, pa.int64())
    b = _month_file(work_dir, "fhv", "2020-02", 2, pa.float64(), extra=True)
    df = lake.read_drifted_months(spark, [a, b])
    assert dict(df.dtypes)["PUlocationID"] == "double"
    got = sorted((r.src_file, r.note) for r in df.collect())
    assert got == [("fhv_tripdata_2019-01.parquet", None)] * 3 + [("fhv_tripdata_2020-02.parquet", "x")] * 2


def test_backfill_lands_months_and_reruns_the_same(spark, work_dir):
    src = os.path.join(work_dir, "src")
    os.makedirs(src)
    for i, p in enumerate(("2019-01", "2019-02", "2019-03")):
        _month_file(src, "fhv", p, 10 + i, pa.int64() if i % 2 == 0 else pa.float64())
        _month_file(src, "green", p, 5 + i)
    specs = [SourceSpec("fhv", f"file://{src}", "fhv_tripdata"), SourceSpec("green", f"file://{src}", "green_tripdata")]
    root = os.path.join(work_dir, "lake")
    manifest = month_manifest(spark, specs, "2019-01", "2019-03")
    first = sorted(tuple(r) for r in lake.backfill(spark, manifest, root).collect())
    assert first == sorted([("fhv", 2019, 1, 10), ("fhv", 2019, 2, 11), ("fhv", 2019, 3, 12),
                            ("green", 2019, 1, 5), ("green", 2019, 2, 6), ("green", 2019, 3, 7)])
    again = sorted(tuple(r) for r in lake.backfill(spark, manifest, root).collect())
    assert again == first
    assert spark.read.parquet(f"{root}/raw/fhv").count() == 33
    # One month of the range that has no file fails the job and names the file.
    wider = month_manifest(spark, specs, "2019-01", "2019-04")
    with pytest.raises(RuntimeError, match="fhv_tripdata_2019-04.parquet"):
        lake.backfill(spark, wider, root)


def test_backfill_refuses_an_empty_month(spark, work_dir):
    src = os.path.join(work_dir, "src")
    os.makedirs(src)
    _month_file(src, "green", "2019-01", 4)
    _month_file(src, "green", "2019-02", 0)
    manifest = month_manifest(spark, [SourceSpec("green", f"file://{src}", "green_tripdata")], "2019-01", "2019-02")
    with pytest.raises(ValueError, match="green_tripdata_2019-02.parquet"):
        lake.backfill(spark, manifest, os.path.join(work_dir, "lake"))


def test_publish_external_returns_rows_right_away_and_reruns(spark, work_dir):
    feed = spark.createDataFrame(
        [(D(2019, 1, 3), "yellow_tripdata_2019-01.parquet"), (D(2019, 1, 31), "yellow_tripdata_2019-02.parquet")],
        "tpep_pickup_datetime timestamp_ntz, src_file string",
    )
    name = f"{new_table_name('lake_db')}.external_trips"
    root = os.path.join(work_dir, "lake")
    for _ in range(2):
        table = lake.publish_external(spark, feed, root, name)
        assert sorted((r.src_year, r.src_month) for r in table.collect()) == [(2019, 1), (2019, 2)]
    assert dict(spark.table(name).dtypes)["src_year"] == "bigint"


def test_publish_external_lands_mixed_months_by_month(spark, work_dir):
    rest = [f"cast(id as double) as {c}" for c in jobs.YELLOW_COLUMNS if c != "src_file"]
    trips = spark.range(0, 400, 1, 4).selectExpr(*rest, "concat('yellow_tripdata_2019-0', 1 + id % 3, '.parquet') as src_file")
    trips.write.parquet(f"{work_dir}/yellow_trips.parquet")
    got = jobs.publish_external(spark, work_dir, f"{work_dir}/lake", f"{new_table_name('lake_db')}.external_trips")
    assert got.drop("src_year", "src_month").exceptAll(trips).count() == 0 and got.count() == 400
    assert got.where("src_file != concat('yellow_tripdata_', src_year, '-0', src_month, '.parquet')").count() == 0
    assert len(got.inputFiles()) == 3  # not one for every month and task that read the trips


def test_ingest_new_files_loads_each_file_once(spark, work_dir):
    src, out, ck = (os.path.join(work_dir, n) for n in ("src", "out", "ck"))
    os.makedirs(src)
    schema = "pickup_datetime timestamp_ntz, PUlocationID bigint"
    _month_file(src, "fhv", "2019-01", 3)
    assert ingest_new_files(spark, src, schema, out, ck) == 3
    assert ingest_new_files(spark, src, schema, out, ck) == 0
    _month_file(src, "fhv", "2019-02", 4)
    _month_file(src, "fhv", "2019-01", 3)  # the same name written again is not read again
    ingest_new_files(spark, src, schema, out, ck)
    assert read_ingested(spark, out).count() == 7


def test_monthly_counts_stream_counts_each_file_once(spark, work_dir):
    src, out, ck = (os.path.join(work_dir, n) for n in ("src", "counts", "ck"))
    os.makedirs(src)
    schema = "pickup_datetime timestamp_ntz, PUlocationID bigint"
    _month_file(src, "fhv", "2019-01", 3)
    monthly_counts_stream(spark, src, schema, out, ck, ts="pickup_datetime")
    _month_file(src, "fhv", "2019-02", 4)
    monthly_counts_stream(spark, src, schema, out, ck, ts="pickup_datetime")
    monthly_counts_stream(spark, src, schema, out, ck, ts="pickup_datetime")
    got = sorted(tuple(r) for r in read_monthly_counts(spark, out).collect())
    assert got == [(2019, 1, 3), (2019, 2, 4)]
    assert read_monthly_counts(spark, out).where(F.col("record_count") > 0).count() == 2


def test_ingest_new_files_in_small_batches(spark, work_dir):
    src, out, ck = (os.path.join(work_dir, n) for n in ("src", "out", "ck"))
    os.makedirs(src)
    schema = "pickup_datetime timestamp_ntz, PUlocationID bigint"
    for i, p in enumerate(("2019-01", "2019-02", "2019-03")):
        _month_file(src, "fhv", p, 2 + i)
    assert ingest_new_files(spark, src, schema, out, ck, max_files_per_batch=1) == 9
    assert read_ingested(spark, out).count() == 9


def test_monthly_counts_before_any_file(spark, work_dir):
    assert read_monthly_counts(spark, os.path.join(work_dir, "nothing-yet")).count() == 0


def test_failed_fetch_keeps_the_previous_copy_and_leaves_no_partial(spark, work_dir):
    src = os.path.join(work_dir, "src")
    os.makedirs(src)
    good = _month_file(src, "green", "2019-01", 5)
    out = os.path.join(work_dir, "copies")
    manifest = spark.createDataFrame([(f"file://{good}", "green/m.parquet")], "url string, key string")
    fetch_files(spark, manifest, out)
    before = open(os.path.join(out, "green", "m.parquet"), "rb").read()
    broken = spark.createDataFrame([(f"file://{src}/gone.parquet", "green/m.parquet")], "url string, key string")
    fetch_files(spark, broken, out, allow_failures=True)
    assert open(os.path.join(out, "green", "m.parquet"), "rb").read() == before
    assert os.listdir(os.path.join(out, "green")) == ["m.parquet"]


def test_ingest_resumes_after_a_stop(spark, work_dir):
    import time

    from farebox.streaming import start_ingest

    src, out, ck = (os.path.join(work_dir, n) for n in ("src", "out", "ck"))
    os.makedirs(src)
    schema = "pickup_datetime timestamp_ntz, PUlocationID bigint"
    for i, p in enumerate(("2019-01", "2019-02", "2019-03", "2019-04")):
        _month_file(src, "fhv", p, 10 + i)
    query = start_ingest(spark, src, schema, out, ck, max_files_per_batch=1)
    deadline = time.time() + 60
    while query.isActive and not query.recentProgress and time.time() < deadline:
        time.sleep(0.05)
    query.stop()
    ingest_new_files(spark, src, schema, out, ck, max_files_per_batch=1)
    ingest_new_files(spark, src, schema, out, ck)
    assert read_ingested(spark, out).count() == 10 + 11 + 12 + 13


def test_monthly_counts_resume_after_a_stop(spark, work_dir):
    import time

    from farebox.streaming import start_monthly_counts

    src, out, ck = (os.path.join(work_dir, n) for n in ("src", "counts", "ck"))
    os.makedirs(src)
    schema = "pickup_datetime timestamp_ntz, PUlocationID bigint"
    for i, p in enumerate(("2019-01", "2019-02", "2019-03")):
        _month_file(src, "fhv", p, 3 + i)
    query = start_monthly_counts(spark, src, schema, out, ck, ts="pickup_datetime", max_files_per_batch=1)
    deadline = time.time() + 60
    while query.isActive and not query.recentProgress and time.time() < deadline:
        time.sleep(0.05)
    query.stop()
    monthly_counts_stream(spark, src, schema, out, ck, ts="pickup_datetime", max_files_per_batch=1)
    monthly_counts_stream(spark, src, schema, out, ck, ts="pickup_datetime")
    got = sorted(tuple(r) for r in read_monthly_counts(spark, out).collect())
    assert got == [(2019, 1, 3), (2019, 2, 4), (2019, 3, 5)]


def test_read_feed_names_each_rows_file(spark, work_dir):
    from farebox.sources.tables import read_feed

    _month_file(work_dir, "fhv", "2019-01", 2)
    _month_file(work_dir, "fhv", "2019-02", 3)
    feed = read_feed(spark, work_dir)
    got = sorted((r.src_file, r["count"]) for r in feed.groupBy("src_file").count().collect())
    assert got == [("fhv_tripdata_2019-01.parquet", 2), ("fhv_tripdata_2019-02.parquet", 3)]
    lake_like = spark.createDataFrame([("x.parquet",)], "src_file string")
    path = os.path.join(work_dir, "kept.parquet")
    lake_like.write.parquet(path)
    assert [r.src_file for r in read_feed(spark, path).collect()] == ["x.parquet"]

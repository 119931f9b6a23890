"""Tables and lakes whose months differ in columns and types, and replacements that fail halfway."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farebox import cli
from farebox.plans.lake import publish_external
from farebox.plans.loads import load_month
from farebox.session import new_table_name
from farebox.sinks import tables
from farebox.sinks.files import parquet_to_csv, read_lake, write_lake
from farebox.sinks.tables import CatalogTable, append_table, overwrite_partitions, replace_table
from farebox.sources.csv import scan_csv
from farebox.sources.tables import read_feed, scan_parquet


def ids(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("own_path", [False, True])
def test_a_failed_rename_leaves_the_old_table(spark, work_dir, monkeypatch, own_path):
    name = new_table_name("kept")
    target = CatalogTable(name, f"{work_dir}/table" if own_path else None)
    replace_table(spark.range(3), target)
    blocked = os.path.join(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:"), name)
    if own_path:  # a leftover in the place where a managed table of that name would go
        os.makedirs(blocked)
        open(f"{blocked}/leftover", "w").close()
        with pytest.raises(Exception, match="(?i)location"):
            replace_table(spark.range(9), name)
    else:
        rename, failures = tables._rename, ["lost connection"]

        def once_broken(session, old, to):
            if to == name and failures:
                raise RuntimeError(failures.pop())
            rename(session, old, to)

        monkeypatch.setattr(tables, "_rename", once_broken)
        with pytest.raises(RuntimeError, match="lost connection"):
            replace_table(spark.range(9), target)
    assert spark.table(name).count() == 3
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith(name)] == [name]


@pytest.mark.parametrize("own_path", [False, True])
def test_appends_widen_the_table(spark, work_dir, own_path):
    name = new_table_name("widened")
    replace_table(spark.sql("select 1L as id, 2L as toll, 'a' as note"), CatalogTable(name, f"{work_dir}/a table" if own_path else None))
    append_table(spark.sql("select 2 as id, 1.5D as toll"), name)
    append_table(spark.sql("select 3L as id, 7L as TOLL, 'c' as note, true as fee"), name)
    assert ids(spark.table(name)) == [(1, 2.0, "a", None), (2, 1.5, None, None), (3, 7.0, "c", True)]
    assert dict(spark.table(name).dtypes) == {"id": "bigint", "toll": "double", "note": "string", "fee": "boolean"}
    for bad, column in (("select 'x' as toll, 4L as id", "toll"), (f"select {2**53 + 1}L as toll, 4L as id", "toll"), ("select 1L as note, 4L as id", "note")):
        with pytest.raises(TypeError, match=column):
            append_table(spark.sql(bad), name)
    assert spark.table(name).count() == 3


def test_a_table_is_not_widened_if_its_own_values_would_change(spark):
    name = new_table_name("large")
    replace_table(spark.sql(f"select {2**63 - 1}L as n"), name)
    with pytest.raises(TypeError, match="n "):
        append_table(spark.sql("select 0.5D as n"), name)
    assert ids(spark.table(name)) == [(2**63 - 1,)]


@pytest.mark.parametrize("own_path", [False, True])
def test_months_of_other_types_join_a_partitioned_table(spark, work_dir, own_path):
    name = new_table_name("months")
    target = CatalogTable(name, f"{work_dir}/months" if own_path else None)
    month = lambda m, zone: spark.sql(f"select {zone} as zone, 'yellow_tripdata_2019-0{m}.parquet' as src_file")
    load_month(month(1, "4L"), target, "2019-01")
    load_month(month(2, "4.5D"), target, "2019-02")
    load_month(month(3, "6L"), target, "2019-03")
    load_month(month(1, "5L"), target, "2019-01")
    assert ids(spark.table(name).select("zone", "src_month")) == [(4.5, 2), (5.0, 1), (6.0, 3)]
    overwrite_partitions(spark.sql("select 1.0D as zone, 'x' as src_file, 2019L as src_year, 1L as src_month"), target, ["src_year", "src_month"])
    assert spark.table(name).where("src_month = 1").first().zone == 1.0


def test_an_external_table_covers_all_landed_months(spark, work_dir):
    table = f"{new_table_name('published')}.trips"
    month = lambda m, columns: spark.sql(f"select {columns}, 'yellow_tripdata_2019-0{m}.parquet' as src_file")
    publish_external(spark, month(1, "4L as zone"), f"{work_dir}/a lake", table)
    kept = {f for f in os.listdir(f"{work_dir}/a lake/raw/yellow/src_year=2019/src_month=1") if f.endswith("parquet")}
    publish_external(spark, month(2, "7L as zone, 'n' as note"), f"{work_dir}/a lake", table)
    assert kept <= set(os.listdir(f"{work_dir}/a lake/raw/yellow/src_year=2019/src_month=1"))
    got = publish_external(spark, month(3, "5.5D as zone"), f"{work_dir}/a lake", table)
    assert ids(got.select("src_month", "zone", "note")) == [(1, 4.0, None), (2, 7.0, "n"), (3, 5.5, None)]
    with pytest.raises(TypeError, match="zone"):
        publish_external(spark, month(4, f"{2**60 + 1}L as zone"), f"{work_dir}/a lake", table)


def test_scans_keep_columns_and_types_of_later_files(spark, work_dir):
    spark.sql("select 1L as n").coalesce(1).write.parquet(f"{work_dir}/in/a")
    spark.sql("select 2.5D as n, 'x' as note").coalesce(1).write.parquet(f"{work_dir}/in/b c")
    both = [f"{work_dir}/in/a", f"{work_dir}/in/b c"]
    assert ids(scan_parquet(spark, *both)) == [(1.0, None), (2.5, "x")]
    assert read_feed(spark, *both).where("src_file like 'part-%'").count() == 2
    parquet_to_csv(spark, both, f"{work_dir}/csv")
    assert ids(scan_csv(spark, f"{work_dir}/csv")) == [("1.0", None), ("2.5", "x")]


def test_a_lake_path_may_hold_spaces(spark, work_dir):
    for m, value in ((1, "1L"), (2, "1.5D")):
        path = write_lake(spark.sql(f"select {value} as n, 2019L as src_year, {m}L as src_month"), f"{work_dir}/my lake", "fhv")
    assert ids(read_lake(spark, path)) == [(1.0, 2019, 1), (1.5, 2019, 2)]


def test_the_command_loads_from_addresses(spark, work_dir, capsys):
    spark.range(4).coalesce(1).write.parquet(f"{work_dir}/in")
    (file,) = (f for f in os.listdir(f"{work_dir}/in") if f.endswith(".parquet"))
    with open(f"{work_dir}/zones.csv", "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n1,X,Y,Z\n")
    database = new_table_name("web")
    cli.main(["--trips", f"file://{work_dir}/in/{file}", "--zones", f"file://{work_dir}/zones.csv", "--database", database])
    assert capsys.readouterr().out.split() == ["yellow_taxi_trips", "4", "zones", "1"]
    assert spark.table(f"{database}.yellow_taxi_trips").agg(F.max("index")).first()[0] == 3
    with pytest.raises(SystemExit):
        cli.main(["--trips", f"file://{work_dir}/in/{file}", "--zones", f"{work_dir}/zones.csv"])

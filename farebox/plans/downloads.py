"""Loads that begin with a web address or a month instead of a file."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.loads import load_trips, load_zones
from farebox.session import new_work_path
from farebox.sinks.tables import CatalogTable, JdbcTable, Target, read_target, table_name
from farebox.sources.fetch import SourceSpec, fetch_files, month_manifest


def load_from_urls(
    spark: SparkSession, trip_urls: Sequence[str], zone_url: str, trips_target: Target, zones_target: Target
) -> DataFrame:
    """Downloads trip files and the zone lookup, then replaces both tables.

    Returns ``(table_name, rows, column_names)`` read back. All files are fetched before a table is
    touched; the error of a failed download names every URL that failed. Files keep their order.
    """
    urls = [*trip_urls, zone_url]
    named = [(url, f"{i:06d}/{url.split('?')[0].rstrip('/').rsplit('/', 1)[-1]}") for i, url in enumerate(urls)]
    root = new_work_path(spark, "downloads")
    fetch_files(spark, spark.createDataFrame(named, "url string, key string"), root)
    paths = [f"{root}/{key}" for _, key in named]
    tables = {table_name(trips_target): load_trips(spark, paths[:-1], trips_target)}
    tables[table_name(zones_target)] = load_zones(spark, paths[-1], zones_target)
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name.rsplit(".", 1)[-1]).alias("table_name"), "rows", F.array(*map(F.lit, df.columns)).alias("column_names"))
        for name, df in tables.items()
    ])


def catch_up_months(
    spark: SparkSession, base_url: str, start: str, end: str, database: str | JdbcTable,
    file_prefix: str = "yellow_tripdata", table_prefix: str = "yellow_taxi",
) -> DataFrame:
    """Downloads the trip file of every month from ``start`` to ``end`` (``yyyy-MM``) into its own table.

    The addresses are ``<base_url>/<file_prefix>_yyyy-MM.parquet`` and the tables
    ``<table_prefix>_yyyy_MM``. Returns all rows read back with their ``table_name``. If a month's
    file cannot be fetched the job fails, names every such month and changes no table.
    """
    manifest = month_manifest(spark, [SourceSpec("trips", base_url, file_prefix, table_prefix=table_prefix)], start, end)
    fetched = fetch_files(spark, manifest, new_work_path(spark, "downloads"), allow_failures=True)
    months = manifest.join(fetched, "url").select("period", "table_name", "path", "status").orderBy("period").collect()
    failed = [f"{m.period:%Y-%m}" for m in months if m.status != "ok"]
    if failed:
        raise RuntimeError(f"no trip file could be fetched for {', '.join(failed)}")
    loaded = []
    for m in months:
        target: Target = database.named(m.table_name) if isinstance(database, JdbcTable) else CatalogTable(f"{database}.{m.table_name}")
        load_trips(spark, m.path, target)
        loaded.append(read_target(spark, target).select(F.lit(m.table_name).alias("table_name"), "*"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), loaded)

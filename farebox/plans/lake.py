"""The lake: monthly files landed under ``raw/<dataset>/src_year=/src_month=`` and external tables.

A backfill turns the months to load into rows of a manifest, fetches every file on the
executors, and lands each dataset with one partitioned write. Partitions are keyed by
the **source file's** period, never by pickup time, so a late row cannot overwrite
another month, and a rerun replaces exactly the months it lands.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.dates import FILE_PERIOD_PATTERN, file_month, file_year
from farebox.plans.loads import copy_to_lake
from farebox.sinks.files import PERIOD_COLUMNS, read_lake, settle_types, write_lake
from farebox.sinks.tables import register_csv_table, register_parquet_table
from farebox.sources.csv import scan_csv
from farebox.sources.drift import read_drifted_months
from farebox.sources.fetch import fetch_files
from farebox.sources.footers import parquet_footers

DEFAULT_EXTERNAL_TABLE = "trips_data_all.external_yellow_tripdata"
DEFAULT_ZONES_TABLE = "trips_data_all.zones"
FILE_COLUMN = "_landed_file"
ZONES_FILE = "taxi_zone_lookup.csv"


def _period_key(file_name: str) -> int:
    """``yyyyMM`` of a monthly file name."""
    found = re.search(FILE_PERIOD_PATTERN, file_name)
    if not found:
        raise ValueError(f"file name {file_name!r} names no yyyy-MM period")
    return int(found.group(1)) * 100 + int(found.group(2))


def backfill(spark: SparkSession, manifest: DataFrame, lake_root: str) -> DataFrame:
    """Lands every manifest file in the lake; ``(dataset, src_year, src_month, rows_written)``.

    1. Fetch every file (executors, once per run; a failed fetch fails the job naming it).
    2. Read every footer in one job: schema and row count per file.
    3. Fail, naming the files, if any fetched month holds no rows (before any write).
    4. Per dataset, read its own files only, widening drifted types, and land them with
       one dynamic-overwrite write: only the landed months are replaced. Each file
       belongs to one month, so every task writes into a single partition and no
       shuffle is needed.
    5. Report the rows now in each landed partition (partition-pruned read back).
    """
    root = lake_root.rstrip("/")
    keyed = manifest.select(
        "dataset", "period", "file_name", "url",
        F.concat(F.lit("landing/"), F.col("dataset"), F.lit("/"), F.col("file_name")).alias("key"),
    )
    fetched = fetch_files(spark, keyed, root)
    files = (
        fetched.join(keyed.select("url", "dataset", "file_name"), "url")
        .select("dataset", "file_name", "path")
        .collect()
    )
    footers = parquet_footers(spark, [r.path for r in files])
    empty = sorted(r.file_name for r in files if footers[r.path][1] == 0)
    if empty:
        raise ValueError(f"month file(s) without rows: {', '.join(empty)}")
    reports = []
    for dataset in sorted({r.dataset for r in files}):
        mine = [r for r in files if r.dataset == dataset]
        df = read_drifted_months(spark, [r.path for r in mine], file_column=FILE_COLUMN, footers=footers)
        landed = df.select(
            *[F.col(f"`{c}`") for c in df.columns if c != FILE_COLUMN],
            file_year(F.col(FILE_COLUMN)).alias("src_year"),
            file_month(F.col(FILE_COLUMN)).alias("src_month"),
        )
        path = write_lake(landed, root, dataset)
        periods = sorted({_period_key(r.file_name) for r in mine})
        back = read_lake(spark, path).where((F.col("src_year") * 100 + F.col("src_month")).isin(periods))
        reports.append(
            back.groupBy("src_year", "src_month")
            .agg(F.count(F.lit(1)).alias("rows_written"))
            .select(F.lit(dataset).alias("dataset"), "src_year", "src_month", "rows_written")
        )
    if not reports:
        return spark.createDataFrame([], "dataset string, src_year bigint, src_month bigint, rows_written bigint")
    return reduce(DataFrame.unionByName, reports)


def publish_external(
    spark: SparkSession,
    feed: DataFrame,
    lake_root: str,
    table: str = DEFAULT_EXTERNAL_TABLE,
    dataset: str = "yellow",
    source_column: str = "src_file",
    rebalance: bool = False,
) -> DataFrame:
    """Lands a feed in the lake and declares an unmanaged table over the landed files.

    Rows go to ``raw/<dataset>/src_year=/src_month=`` by their file's period; the table is
    registered over that folder without copying it, its database created if missing,
    and its partitions recovered so it returns every row right away. Its columns are those of all landed months,
    also of earlier runs; months whose types are narrower are rewritten. Returns the table.
    A feed read from monthly files lands without a shuffle; pass ``rebalance`` when every
    task holds rows of many months, to trade a shuffle for fewer, larger files.
    """
    landed = feed.select(
        "*", file_year(source_column).alias("src_year"), file_month(source_column).alias("src_month")
    )
    path = write_lake(landed, lake_root, dataset, rebalance=rebalance)
    return register_parquet_table(spark, table, path, settle_types(spark, path), PERIOD_COLUMNS)


def publish_zones_external(
    spark: SparkSession, source: str, lake_root: str, table: str = DEFAULT_ZONES_TABLE
) -> DataFrame:
    """Lands the zone lookup CSV unchanged in ``raw/zones/`` and declares a CSV table over it.

    Column types are detected from the landed file (integers widened to ``bigint``);
    text stays as written, an empty field is null. The file always lands under one name, so
    a new file replaces the last one. Returns the table.
    """
    copy = copy_to_lake(spark, source, lake_root, folder="raw/zones", name=ZONES_FILE)
    folder = copy.rsplit("/", 1)[0]
    schema = scan_csv(spark, folder, infer=True, multiline=True).schema
    return register_csv_table(spark, table, folder, schema)

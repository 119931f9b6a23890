"""Load jobs: trip and zone tables in a catalog or database, month by month or in full.

Every load is one Spark plan from the source files to the target: executors read,
type and write in parallel, and nothing passes through the driver except table names
and row counts. A job validates what it can before it touches the target.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.dates import day_of, file_month, file_year
from farebox.operators.columns import lowercase_columns, parse_timestamps, type_text_columns
from farebox.operators.index import with_row_index
from farebox.plans.zones import NULL_TOKENS_SQL, enrich_zones
from farebox.sinks.tables import (
    DEFAULT_BATCH_ROWS,
    CatalogTable,
    JdbcTable,
    LakePath,
    Target,
    append_table,
    create_empty_table,
    overwrite_partitions,
    read_target,
    replace_table,
    table_name,
)
from farebox.sources.csv import csv_header, scan_csv
from farebox.sources.drift import file_paths, merged_scan, read_drifted_months
from farebox.sources.fetch import fetch_files
from farebox.sources.tables import scan_parquet

# Column types of the yellow-cab feed, used to type its comma-separated export.
YELLOW_TYPES: dict[str, T.DataType] = {
    "VendorID": T.LongType(),
    "tpep_pickup_datetime": T.TimestampNTZType(),
    "tpep_dropoff_datetime": T.TimestampNTZType(),
    "passenger_count": T.DoubleType(),
    "trip_distance": T.DoubleType(),
    "RatecodeID": T.DoubleType(),
    "store_and_fwd_flag": T.StringType(),
    "PULocationID": T.LongType(),
    "DOLocationID": T.LongType(),
    "payment_type": T.LongType(),
    "fare_amount": T.DoubleType(),
    "extra": T.DoubleType(),
    "mta_tax": T.DoubleType(),
    "tip_amount": T.DoubleType(),
    "tolls_amount": T.DoubleType(),
    "improvement_surcharge": T.DoubleType(),
    "total_amount": T.DoubleType(),
    "congestion_surcharge": T.DoubleType(),
    "src_file": T.StringType(),
}
YELLOW_TIMESTAMPS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
PERIOD_COLUMNS = ("src_year", "src_month")


def _paths(sources: str | Sequence[str]) -> list[str]:
    return [sources] if isinstance(sources, str) else list(sources)


# ---------------------------------------------------------------- full refreshes


def indexed_trips(spark: SparkSession, sources: str | Sequence[str],
                  timestamp_columns: Sequence[str] = YELLOW_TIMESTAMPS) -> DataFrame:
    """Parquet trip files with a leading gapless ``index`` and zone-less timestamps.

    Every column that any file has is there, null where a file lacks it and with the type that
    holds all files' values.
    """
    paths = _paths(sources)
    df = merged_scan(spark, *paths)
    if df is not None:
        indexed = with_row_index(df)
    else:
        split = ("_split_file", "_split_start")
        files = file_paths(spark.read.parquet(*paths))
        indexed = with_row_index(read_drifted_months(spark, files, source_column=None, split_columns=split), split_columns=split)
    present = [c for c in timestamp_columns if c in indexed.columns]
    return parse_timestamps(indexed, present)


def load_trips(spark: SparkSession, sources: str | Sequence[str], target: Target,
               timestamp_columns: Sequence[str] = YELLOW_TIMESTAMPS) -> DataFrame:
    """Full refresh of a trip table from Parquet files; returns the table read back.

    Columns: ``index`` (0-based position, files in path order, rows in file order,
    no gaps), then every column of any source file. A missing or unreadable source fails
    the job and leaves the old table as it was. A rerun replaces the table.
    """
    replace_table(indexed_trips(spark, sources, timestamp_columns), target)
    return read_target(spark, target)


def load_trips_from_csv(
    spark: SparkSession,
    source: str,
    target: Target,
    types: dict[str, T.DataType] | None = None,
    batch_rows: int = DEFAULT_BATCH_ROWS,
    multiline: bool = False,
) -> DataFrame:
    """Loads trips exported as CSV text into a typed table; returns the table read back.

    Every field is read as text, so nothing is guessed: null tokens become null,
    numbers and timestamps are parsed ignoring surrounding spaces (timestamps with a
    space or ``T`` and up to six fraction digits), strings keep their text, and any text
    that still does not parse fails the job, as does a line with too few or too many fields. The target is created empty with the
    typed schema, then the rows are appended (database inserts in ``batch_rows``
    batches) without deduplication. ``index`` is the 0-based input position. Large
    exports are split across tasks by line; pass ``multiline`` if quoted fields hold
    line breaks.
    """
    text = scan_csv(spark, source, multiline=multiline, strict=True)
    typed = type_text_columns(with_row_index(text), types or YELLOW_TYPES)
    create_empty_table(typed, target)
    append_table(typed, target, batch_rows)
    return read_target(spark, target)


def zone_table(spark: SparkSession, source: str) -> DataFrame:
    """The zone lookup CSV as loaded: lowercased headers, ``index``, integer id, null tokens as null."""
    text = scan_csv(spark, source, multiline=True)
    header = csv_header(spark, source)
    if len(header) == len(text.columns):
        text = text.toDF(*header)
    text = lowercase_columns(text)
    return type_text_columns(with_row_index(text), {"locationid": T.LongType()})


def load_zones(spark: SparkSession, source: str, target: Target, lake_root: str | None = None) -> DataFrame:
    """Full refresh of the zone lookup from its CSV file; returns the table read back.

    Headers are lowercased (two headers that become equal fail the job), text equal to
    a null token is null (so a zone named ``NA`` is missing while ``NV`` stays), and
    ``index`` is the 0-based row position. With ``lake_root`` the file is also copied
    unchanged to ``<lake_root>/raw/<file name>``.
    """
    replace_table(zone_table(spark, source), target)
    if lake_root:
        copy_to_lake(spark, source, lake_root)
    return read_target(spark, target)


def copy_to_lake(spark: SparkSession, source: str, lake_root: str, folder: str = "raw", name: str | None = None) -> str:
    """Copies one file unchanged into ``<lake_root>/<folder>/``, under its own name or ``name``; returns the copy's path."""
    name = name or source.rstrip("/").rsplit("/", 1)[-1]
    url = source if "://" in source else f"file://{source}"
    manifest = spark.createDataFrame([(url, f"{folder}/{name}")], "url string, key string")
    return fetch_files(spark, manifest, lake_root).first()["path"]


def ingest_trips_and_zones(
    spark: SparkSession,
    trip_source: str | Sequence[str],
    zone_source: str,
    trips_target: Target,
    zones_target: Target,
) -> DataFrame:
    """The command-line loader: trips first, then zones; ``(table_name, rows)`` read back.

    A failed trip load raises before the zones are touched.
    """
    trips = load_trips(spark, trip_source, trips_target)
    zones = load_zones(spark, zone_source, zones_target)
    return table_counts({table_name(trips_target): trips, table_name(zones_target): zones})


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rows)`` for tables read back; one global count each, 0 for an empty table.

    ``table_name`` is the bare table name, without its database.
    """
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name.rsplit(".", 1)[-1]).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- appends


def append_trips(feed: DataFrame, target: Target, batch_rows: int = DEFAULT_BATCH_ROWS) -> None:
    """Appends trip rows to an existing table; rows already there are never changed or deduplicated."""
    append_table(feed, target, batch_rows)


def add_trip_file(spark: SparkSession, source: str, target: CatalogTable | str) -> None:
    """Adds the rows of one trip file to a catalog table that lives through changes of the feed; the first file creates it.

    The table gains the columns that the file adds, and widens a column whose numbers changed their type. A column that can't
    hold both fails the load, which names it and leaves the table as it was.
    """
    rows, name = scan_parquet(spark, source), table_name(target)
    if spark.catalog.tableExists(name):
        append_table(rows, name)
    else:
        replace_table(rows, target)


# ---------------------------------------------------------------- one month at a time


def month_file_name(period: str, file_prefix: str = "yellow_tripdata") -> str:
    """``<file_prefix>_<yyyy-MM>.parquet``."""
    return f"{file_prefix}_{period}.parquet"


def month_rows(feed: DataFrame, period: str, file_prefix: str = "yellow_tripdata",
               source_column: str = "src_file") -> DataFrame:
    """The rows of the month file of ``period`` (``yyyy-MM``), tagged ``src_year``/``src_month``.

    The period is the file's, never the pickup time: a late row stays in its file's month.
    """
    year, month = int(period[:4]), int(period[5:7])
    rows = feed.where(F.col(source_column) == F.lit(month_file_name(period, file_prefix)))
    return rows.select(
        "*", F.lit(year).cast("bigint").alias("src_year"), F.lit(month).cast("bigint").alias("src_month")
    )


def load_month(
    feed: DataFrame,
    target: Target,
    period: str,
    file_prefix: str = "yellow_tripdata",
    table_prefix: str = "yellow_taxi",
) -> None:
    """Replaces one source month of a trip table and leaves the other months untouched.

    For a path or catalog table the month is the partition ``src_year``/``src_month``
    and only it is overwritten (a rerun leaves exactly one copy). For a database the
    month goes to its own table ``<table_prefix>_<yyyy_MM>``. A missing or empty month
    file fails the job before anything is written, so the old month stays.
    """
    rows = month_rows(feed, period, file_prefix)
    if rows.limit(1).count() == 0:
        raise FileNotFoundError(f"month file {month_file_name(period, file_prefix)} is missing or empty")
    if isinstance(target, JdbcTable):
        replace_table(rows.drop(*PERIOD_COLUMNS), target.named(f"{table_prefix}_{period.replace('-', '_')}"))
        return
    overwrite_partitions(rows, target, PERIOD_COLUMNS)


def month_periods(feed: DataFrame, source_column: str = "src_file") -> list[str]:
    """The ``yyyy-MM`` periods named by the feed's files (one small aggregate, sorted)."""
    found = (
        feed.select(source_column)
        .distinct()
        .select(F.format_string("%04d-%02d", file_year(source_column), file_month(source_column)).alias("p"),
                    file_year(source_column).alias("y"))
        .where(F.col("y").isNotNull())
        .select("p")
        .distinct()
        .collect()
    )
    return sorted(r.p for r in found)


def load_month_tables(
    feed: DataFrame,
    database: str | JdbcTable,
    periods: Sequence[str] | None = None,
    file_prefix: str = "yellow_tripdata",
    table_prefix: str = "yellow_taxi",
    max_concurrent: int = 4,
) -> DataFrame:
    """Loads each month into its own table ``<table_prefix>_<yyyy_MM>``; ``(table_name, rows)``.

    ``database`` is a catalog database or a JDBC connection. Each table holds its
    month's rows as :func:`load_trips` writes them, ``index`` restarting at 0. Rerunning
    a month replaces only that month's table. Months are independent writes, so up to
    ``max_concurrent`` of them run at once (Spark schedules jobs from several driver
    threads side by side); each month reads only its own file's rows.
    """
    spark = feed.sparkSession
    timestamps = [c for c in YELLOW_TIMESTAMPS if c in feed.columns]

    def load(period: str) -> tuple[str, Target]:
        rows = feed.where(F.col("src_file") == F.lit(month_file_name(period, file_prefix)))
        name = f"{table_prefix}_{period.replace('-', '_')}"
        target: Target = database.named(name) if isinstance(database, JdbcTable) else CatalogTable(f"{database}.{name}")
        replace_table(parse_timestamps(with_row_index(rows), timestamps), target)
        return name, target

    months = list(periods) if periods is not None else month_periods(feed)
    if not months:
        return spark.createDataFrame([], "table_name string, rows bigint")
    with ThreadPoolExecutor(max_workers=max(1, max_concurrent)) as pool:
        written = list(pool.map(load, months))
    return table_counts({name: read_target(spark, target) for name, target in written})


# ---------------------------------------------------------------- curated table


def curated_trips(trips: DataFrame, zones: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips with ``pickup_date``, source period and pickup/drop-off zone names and boroughs.

    The lookup is broadcast, so trips are never shuffled; a null or unknown id gives nulls.
    """
    dated = trips.select(
        "*",
        day_of(ts).alias("pickup_date"),
        file_year("src_file").alias("src_year"),
        file_month("src_file").alias("src_month"),
    )
    named = enrich_zones(dated, zones, with_borough=True)
    return named.select(
        *trips.columns, "pickup_date", "src_year", "src_month",
        "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough",
    )


def curate_trips(trips: DataFrame, zones: DataFrame, target: Target | LakePath, rebalance: bool = True) -> None:
    """Writes :func:`curated_trips` partitioned by ``src_year``/``src_month``.

    Only the periods present in ``trips`` are rewritten; other periods stay as they are.
    By default rows are rebalanced by period before writing, so each task writes few
    files, and adaptive execution splits a period holding a large share of the rows over
    many tasks; ``rebalance=False`` skips that shuffle when each task holds one period.
    Each task sorts its rows by period and ``pickup_date`` (no shuffle), which is the order
    that a partitioned write keeps, so a query
    filtering on ``pickup_date`` skips row groups by their statistics; a pushed filter
    on the zone-less pickup timestamp does not skip Parquet data.
    """
    curated = curated_trips(trips, zones)
    if rebalance:
        curated = curated.hint("rebalance", *PERIOD_COLUMNS)
    curated = curated.sortWithinPartitions(*PERIOD_COLUMNS, "pickup_date")
    overwrite_partitions(curated, target, PERIOD_COLUMNS)


# Reference queries in DuckDB SQL over the views ``yellow_trips`` and ``taxi_zones``.

# Curated trips: every trip with its pickup date, file period and zone names and boroughs.
CURATED_TRIPS_SQL = f"""
WITH z AS (
  SELECT CAST(LocationID AS BIGINT) AS id,
         CASE WHEN Zone IN ({NULL_TOKENS_SQL}) THEN NULL ELSE Zone END AS zone,
         CASE WHEN Borough IN ({NULL_TOKENS_SQL}) THEN NULL ELSE Borough END AS borough
  FROM taxi_zones)
SELECT y.*, CAST(y.tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(regexp_extract(y.src_file, '_(\\d{{4}})-(\\d{{2}})\\.', 1) AS BIGINT) AS src_year,
       CAST(regexp_extract(y.src_file, '_(\\d{{4}})-(\\d{{2}})\\.', 2) AS BIGINT) AS src_month,
       pu.zone AS pickup_zone, pu.borough AS pickup_borough, drp.zone AS dropoff_zone, drp.borough AS dropoff_borough
FROM yellow_trips y
LEFT JOIN z pu ON y.PULocationID = pu.id
LEFT JOIN z drp ON y.DOLocationID = drp.id
"""

# Every source month loaded into its partition: the trips with their file's year and month.
TRIPS_BY_SOURCE_MONTH_SQL = """
SELECT *, CAST(regexp_extract(src_file, '_(\\d{4})-(\\d{2})\\.', 1) AS BIGINT) AS src_year,
          CAST(regexp_extract(src_file, '_(\\d{4})-(\\d{2})\\.', 2) AS BIGINT) AS src_month
FROM yellow_trips
"""

# All trips appended once, then the rows of the first file (by name) appended again.
APPENDED_TRIPS_SQL = """
SELECT * FROM yellow_trips
UNION ALL
SELECT * FROM yellow_trips WHERE src_file = (SELECT min(src_file) FROM yellow_trips)
"""

# Rows per month table yellow_taxi_yyyy_MM.
MONTH_TABLE_ROWS_SQL = """
SELECT 'yellow_taxi_' || replace(regexp_extract(src_file, '_(\\d{4}-\\d{2})\\.', 1), '-', '_') AS table_name,
       count(*) AS rows
FROM yellow_trips GROUP BY 1
"""

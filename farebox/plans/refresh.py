"""Keeping a trip table in step with a folder of monthly files that also changes old files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sinks.files import read_lake
from farebox.sources.drift import scan_widened
from farebox.sources.footers import parquet_footers

LOADS_SCHEMA = "file string, bytes bigint, modified timestamp, load_run bigint"


def read_loads(spark: SparkSession, table_dir: str) -> DataFrame:
    """What each run of :func:`refresh_changed_files` loaded: ``file, bytes, modified, load_run``."""
    try:
        return spark.read.schema(LOADS_SCHEMA).parquet(f"{table_dir.rstrip('/')}/loads")
    except AnalysisException:
        return spark.createDataFrame([], LOADS_SCHEMA)


def refresh_changed_files(spark: SparkSession, source_dir: str, table_dir: str) -> list[str]:
    """Loads the Parquet files of ``source_dir`` that are new, or have another size or time than when last loaded.

    Each replaces the rows of its file; all other rows keep their place and files. Returns the names of the loaded
    files; without any, nothing is written. Files may differ in columns and types. One without rows fails the run, as
    does an unreadable one, before anything is written. Rows of files that have left the source stay.

    ``table_dir`` holds the rows, one folder for each source file, and a record of loads. A run is recorded
    after its rows are written, so one that was stopped is simply repeated by the next.
    """
    present = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(source_dir).select(
        "path", F.element_at(F.split("path", "/"), -1).alias("file"), F.col("length").alias("bytes"), F.col("modificationTime").alias("modified"))
    loads = read_loads(spark, table_dir)
    latest = loads.groupBy("file").agg(F.max_by(F.struct("bytes", "modified"), "load_run").alias("last")).select("file", "last.*")
    changed = present.join(latest, ["file", "bytes", "modified"], "left_anti").orderBy("file").collect()
    if not changed:
        return []
    paths = [r.path for r in changed]
    footers = parquet_footers(spark, paths)
    empty = [r.file for r in changed if not footers[r.path][1]]
    if empty:
        raise ValueError(f"trip file(s) without rows: {', '.join(empty)}")
    run = (loads.agg(F.max("load_run")).first()[0] or 0) + 1
    rows = scan_widened(spark, *paths, source_column="source_file").withColumn("load_run", F.lit(run).cast("bigint"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(f"{table_dir.rstrip('/')}/rows")
    record = spark.createDataFrame([(r.file, r.bytes, r.modified, run) for r in changed], LOADS_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{table_dir.rstrip('/')}/loads")
    return [r.file for r in changed]


def read_refreshed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of all loaded files with ``load_run``, the run that last loaded their file."""
    return read_lake(spark, f"{table_dir.rstrip('/')}/rows", ()).drop("source_file")

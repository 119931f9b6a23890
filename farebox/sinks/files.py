"""Writing files: CSV, Parquet and the partitioned lake."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.schema import changed_types, require_exact
from farebox.session import new_work_path
from farebox.sources.csv import scan_csv
from farebox.sources.drift import file_paths, merged_scan, scan_widened
from farebox.sources.footers import parquet_footers

# Partition columns of the lake: the year and month of each row's source file.
PERIOD_COLUMNS = ("src_year", "src_month")

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A CSV file whose text may hold line breaks is read by one task from end to end, so no file gets more rows than this.
MAX_CSV_FILE_ROWS = 500_000


def timestamps_as_text(df: DataFrame) -> DataFrame:
    """Writes timestamps as ``yyyy-MM-dd HH:mm:ss`` plus only the fraction digits needed.

    Spark's default CSV timestamp format keeps milliseconds only; the text form of a
    timestamp keeps every microsecond.
    """
    return df.select(
        *[
            df[f"`{f.name}`"].cast("string").alias(f.name)
            if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))
            else df[f"`{f.name}`"]
            for f in df.schema.fields
        ]
    )


def write_csv(df: DataFrame, dst: str, mode: str = "overwrite", max_file_rows: int = MAX_CSV_FILE_ROWS) -> None:
    """CSV with one header line per file, nulls as empty fields and RFC 4180 quoting; no index column.

    A task with more than ``max_file_rows`` rows writes several files.
    """
    writer = timestamps_as_text(df).write.mode(mode).options(**CSV_WRITE_OPTIONS)
    writer.option("maxRecordsPerFile", max_file_rows).csv(dst)


def parquet_to_csv(spark: SparkSession, src: str | Sequence[str], dst: str) -> None:
    """Rewrites Parquet files as CSV, losing no value (microseconds and doubles included) and no column that only some files have."""
    paths = [src] if isinstance(src, str) else list(src)
    write_csv(scan_widened(spark, *paths), dst)


def csv_to_parquet(spark: SparkSession, src: str, dst: str, multiline: bool = True) -> None:
    """Converts a CSV file (``.csv`` suffix) to Parquet with detected column types.

    Any other suffix is refused before anything is read or written. Quoted line breaks
    are kept by default; pass ``multiline=False`` to split a large file across tasks.
    """
    if not src.rstrip("/").endswith(".csv"):
        raise ValueError(f"can only convert CSV sources (a .csv name), got {src!r}")
    scan_csv(spark, src, infer=True, multiline=multiline).write.mode("overwrite").parquet(dst)


def read_lake(spark: SparkSession, path: str, period_columns: Sequence[str] = PERIOD_COLUMNS) -> DataFrame:
    """Reads a partitioned lake folder; period partition columns come back as ``bigint``.

    Spark infers small partition values as ``int``; the lake writes them as ``bigint``. Months
    may have landed with other columns or types: every column comes back, with the type that
    holds all its values.
    """
    df = scan_widened(spark, path)
    return df.select(
        *[F.col(f"`{c}`").cast("bigint").alias(c) if c in period_columns else F.col(f"`{c}`") for c in df.columns]
    )


def write_lake(
    df: DataFrame,
    root: str,
    dataset: str,
    partition_by: Sequence[str] = PERIOD_COLUMNS,
    rebalance: bool = False,
) -> str:
    """Lands ``df`` under ``<root>/raw/<dataset>/<partition>=...`` and returns that folder.

    Dynamic partition overwrite: a rerun replaces exactly the partitions present in
    ``df`` and leaves every other month alone. By default rows are written by the task
    that read them: input read from monthly files puts each task in one partition, so
    no shuffle is spent. With ``rebalance`` (input mixing many periods in every task)
    rows are first rebalanced by partition so each task writes few files; adaptive
    execution splits a period holding a large share of the rows over several tasks.
    """
    path = f"{root.rstrip('/')}/raw/{dataset}"
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def settle_types(spark: SparkSession, path: str, partition_by: Sequence[str] = PERIOD_COLUMNS) -> T.StructType:
    """Gives every file of a partitioned folder the same column types, and returns the schema of the whole folder.

    An engine that reads the folder through one table definition needs that. Only partitions with files of another
    type are rewritten, from a copy in the session's shared folder. Fails before it writes, naming the column, if a value would change.
    """
    if merged_scan(spark, path) is None:
        whole = read_lake(spark, path, partition_by)
        footers = parquet_footers(spark, file_paths(spark.read.parquet(path)))
        one_of_each = {types: file for file, (types, _) in footers.items()}
        stale = set()
        for types, file in one_of_each.items():
            part = spark.read.option("basePath", path).parquet(file)
            other, _ = changed_types(part.drop(*partition_by).schema, whole.drop(*partition_by).schema)
            if other:
                same = [f for f, (t, _) in footers.items() if t == types]
                require_exact(spark.read.parquet(*same), other)
                stale |= {tuple(re.findall(r"/[^/=]+=([^/]*)", f)[-len(partition_by):]) for f in same}
        months = [reduce(Column.__and__, [F.col(c).cast("string") == v for c, v in zip(partition_by, values)]) for values in stale]
        staged = new_work_path(spark, "retyped")
        whole.where(reduce(Column.__or__, months)).write.parquet(staged)
        again = spark.read.schema(whole.schema).parquet(staged)
        again.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    return read_lake(spark, path, partition_by).schema

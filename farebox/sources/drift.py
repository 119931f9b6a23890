"""Reading Parquet files whose columns or column types changed over time."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.schema import union_widened
from farebox.sources.footers import parquet_footers


def read_drifted_months(
    spark: SparkSession,
    paths: Sequence[str],
    source_column: str | None = "src_file",
    file_column: str | None = None,
    footers: dict[str, tuple[str, int]] | None = None,
    split_columns: tuple[str, str] | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """Reads monthly Parquet files whose column types or column sets differ, losing no row.

    Files are grouped by schema (footers only), each group is read with one scan, and
    the groups are combined by name with widened types (bigint and double become
    double); a column a file lacks is null for its rows. Fails only when some column's
    types cannot be widened. Rows without ``source_column`` get their file name there;
    with ``file_column`` every row also carries its file name in that column.
    ``footers`` (from :func:`~farebox.sources.footers.parquet_footers`) saves reading the footers again.
    ``split_columns`` names two more columns for the path and start of each row's input split, and
    ``base_path`` the root of partition folders above the files.
    """
    if not paths:
        raise ValueError("no files to read")
    footers = footers or parquet_footers(spark, paths)
    groups: dict[str, list[str]] = {}
    for path in sorted(paths):
        groups.setdefault(footers[path][0], []).append(path)
    frames = []
    for group in groups.values():
        df = (spark.read.option("basePath", base_path) if base_path else spark.read).parquet(*group)
        extra = []
        if source_column and source_column not in df.columns:
            extra.append(F.col("_metadata.file_name").alias(source_column))
        if file_column:
            extra.append(F.col("_metadata.file_name").alias(file_column))
        if split_columns:
            extra += [F.col(f"_metadata.{c}").alias(name) for c, name in zip(("file_path", "file_block_start"), split_columns)]
        frames.append(df.select("*", *extra) if extra else df)
    return union_widened(frames)


def merged_scan(spark: SparkSession, *paths: str) -> DataFrame | None:
    """One scan with every column that any file has, or ``None`` if a column's types differ.

    Merging the schemas reads every footer, on the executors; an unreadable one fails here.
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(*paths)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        return None


def file_paths(df: DataFrame) -> list[str]:
    """The files behind a file scan, sorted by path. Spark lists them as addresses; these are plain paths again."""
    return sorted(map(unquote, df.inputFiles()))


def scan_widened(spark: SparkSession, *paths: str, source_column: str | None = None) -> DataFrame:
    """Parquet files or folders with every column that any file has, in the type that holds all its values.

    One scan where the types agree. Otherwise files are read in groups of equal types; a folder keeps its partition columns.
    ``source_column`` names each row's file, unless the data has that column.
    """
    df = merged_scan(spark, *paths)
    if df is not None:
        if source_column is None or source_column in df.columns:
            return df
        return df.select("*", F.col("_metadata.file_name").alias(source_column))
    files = file_paths(spark.read.parquet(*paths))
    folder = paths[0] if len(paths) == 1 and not set("*?[{") & set(paths[0]) else None
    return read_drifted_months(spark, files, source_column=source_column, base_path=folder)

"""Reading Parquet data: single files, folders of monthly files and folders of named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.sources.drift import scan_widened


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def scan_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Reads all rows and columns of Parquet files or folders.

    A column that only some files have is null in the others' rows; where types differ, the wider one holds all values.
    """
    if not paths:
        raise ValueError("no Parquet paths given")
    return scan_widened(spark, *paths)


def read_feed(spark: SparkSession, *paths: str, source_column: str = "src_file") -> DataFrame:
    """Reads monthly trip files and names each row's file in ``source_column``.

    Feeds delivered as one file per month carry no column naming their file; the name
    comes from the scan's ``_metadata.file_name``. Data that already has the column
    (for example a lake table) is returned unchanged.
    """
    return scan_widened(spark, *paths, source_column=source_column)

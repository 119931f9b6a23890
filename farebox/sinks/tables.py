"""Writing tables to the Spark catalog or to a database by JDBC connection.

A *target* is either a catalog table (:class:`CatalogTable`, or a plain table name) or
a database table reached by connection (:class:`JdbcTable`). Every write runs on the
executors in parallel; no row passes through the driver.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Union
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.schema import changed_types, require_exact
from farebox.session import new_table_name, new_work_path

# Rows per database insert batch (the JDBC ``batchsize``).
DEFAULT_BATCH_ROWS = 100_000


@dataclass(frozen=True)
class CatalogTable:
    """A table in the Spark catalog, optionally stored at ``path`` (an unmanaged table)."""

    name: str
    path: str | None = None


# At most this many connections write to or read from one database table at once.
DEFAULT_JDBC_CONNECTIONS = 8


@dataclass(frozen=True)
class JdbcTable:
    """A database table reached by a JDBC connection.

    ``num_partitions`` caps the concurrent connections (Spark coalesces a write to it),
    so a large cluster does not open one connection per task.
    """

    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict)
    num_partitions: int | None = DEFAULT_JDBC_CONNECTIONS

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "dbtable": self.table, **self.properties}
        if self.num_partitions:
            opts["numPartitions"] = str(self.num_partitions)
        return opts

    def named(self, table: str) -> "JdbcTable":
        return JdbcTable(self.url, table, self.properties, self.num_partitions)


@dataclass(frozen=True)
class LakePath:
    """A Parquet folder on shared storage, addressed by path (partitioned or not)."""

    path: str


Target = Union[CatalogTable, JdbcTable, LakePath, str]


def _as_target(target: Target) -> CatalogTable | JdbcTable | LakePath:
    return CatalogTable(target) if isinstance(target, str) else target


def table_name(target: Target) -> str:
    t = _as_target(target)
    if isinstance(t, CatalogTable):
        return t.name
    return t.table if isinstance(t, JdbcTable) else t.path


def _write(df: DataFrame, target: Target, mode: str, batch_rows: int | None = None,
           partition_by: Sequence[str] = ()) -> None:
    t = _as_target(target)
    if isinstance(t, JdbcTable):
        writer = df.write.format("jdbc").options(**t.options()).mode(mode)
        if batch_rows:
            writer = writer.option("batchsize", str(batch_rows))
        writer.save()
        return
    writer = df.write.format("parquet").mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if isinstance(t, LakePath):
        writer.save(t.path)
        return
    if t.path:
        writer = writer.option("path", t.path)
    writer.saveAsTable(t.name)


def replace_table(df: DataFrame, target: Target, partition_by: Sequence[str] = ()) -> None:
    """Replaces the target's schema and rows; a load that fails at any point leaves the old table.

    The rows are written completely before the target is touched. For a catalog table they
    form a new table. The old one steps aside under a backup name while the new one takes over its
    name, comes back if that fails, and is dropped only afterwards. One with a ``path`` gets a new folder
    under that path for each load; storage keeps the folders of earlier loads. For a folder or a database rows are
    first written to the session's shared folder. The last step of a database overwrite drops and recreates the
    table, which the database does not make atomic.
    """
    t = _as_target(target)
    spark = df.sparkSession
    if not isinstance(t, CatalogTable):
        staged = new_work_path(spark, "staged")
        df.write.parquet(staged)
        _write(spark.read.schema(df.schema).parquet(staged), t, "overwrite", partition_by=partition_by)
        return
    new, backup = new_table_name(t.name), new_table_name(t.name)
    folder = f"{t.path.rstrip('/')}/load-{new.rsplit('_', 1)[-1]}" if t.path else None
    try:
        _write(df, CatalogTable(new, folder), "errorifexists", partition_by=partition_by)
        replaces = spark.catalog.tableExists(t.name)
        if replaces:
            _rename(spark, t.name, backup)
        try:
            _rename(spark, new, t.name)
        except Exception:
            if replaces:
                _rename(spark, backup, t.name)
            raise
        if replaces:
            spark.sql(f"DROP TABLE {backup}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {new}")


def _rename(spark: SparkSession, name: str, to: str) -> None:
    spark.sql(f"ALTER TABLE {name} RENAME TO {to}")
    if _is_partitioned(spark, to):  # a managed table's folder moves, and its partitions are to be found there
        spark.sql(f"MSCK REPAIR TABLE {to} SYNC PARTITIONS")


def create_empty_table(df: DataFrame, target: Target, partition_by: Sequence[str] = ()) -> None:
    """Replaces the target with an empty table of ``df``'s schema."""
    _write(df.limit(0), target, "overwrite", partition_by=partition_by)


def append_table(df: DataFrame, target: Target, batch_rows: int = DEFAULT_BATCH_ROWS) -> None:
    """Appends rows without deduplication; database inserts go in batches of ``batch_rows``.

    A catalog table gains the columns that only ``df`` has (null in its older rows), and columns
    that only the table has are null in the new rows. Where the types of a column differ, it gets the one
    that holds all values; widening the table's own column rewrites the table. If no type does, or a value would
    change, the append fails, names the column and leaves the table as it was.
    """
    t = _as_target(target)
    if isinstance(t, CatalogTable):
        _conformed(df, t.name).write.insertInto(t.name, overwrite=False)
    elif isinstance(t, LakePath):
        df.write.mode("append").parquet(t.path)
    else:
        _write(df, t, "append", batch_rows=batch_rows)


def _conformed(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the columns and types of catalog table ``name``, after adding and widening columns of the table."""
    spark = df.sparkSession
    table = spark.table(name)
    of_table, of_rows = changed_types(table.schema, df.schema)
    require_exact(df, of_rows)
    require_exact(table, of_table)
    if of_table:
        _widen_columns(table, name, of_table)
    have = {c.lower() for c in table.columns}
    new = [f for f in df.schema.fields if f.name.lower() not in have]
    if new:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns})")
    given = {c.lower() for c in df.columns}
    return df.select(*[
        (F.col(f"`{f.name}`") if f.name.lower() in given else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in spark.table(name).schema.fields
    ])


def _widen_columns(table: DataFrame, name: str, types: Mapping[str, T.DataType]) -> None:
    """Rewrites a catalog table with other types for some columns, as its files hold the old ones."""
    spark = table.sparkSession
    partition_by = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    path = None
    if spark.catalog.getTable(name).tableType != "MANAGED":
        path = re.sub(r"/load-[0-9a-f]+/?$", "", _location(spark, name))
    replace_table(table.withColumns({c: F.col(f"`{c}`").cast(t) for c, t in types.items()}), CatalogTable(name, path), partition_by)


def _location(spark: SparkSession, name: str) -> str:
    """The folder of a catalog table, as a path (the catalog writes it as an address, with escapes)."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    return unquote(described)


def read_target(spark: SparkSession, target: Target) -> DataFrame:
    """Reads a target back (``spark.table`` or a JDBC read; timestamps without zone)."""
    t = _as_target(target)
    if isinstance(t, JdbcTable):
        return spark.read.format("jdbc").options(**t.options()).option("preferTimestampNTZ", "true").load()
    if isinstance(t, LakePath):
        from farebox.sinks.files import read_lake

        return read_lake(spark, t.path)
    return spark.table(t.name)


def overwrite_partitions(df: DataFrame, target: Target, partition_by: Sequence[str]) -> None:
    """Replaces exactly the partitions present in ``df``; other partitions stay untouched.

    The write itself asks for dynamic partition overwrite, so no session setting changes. A
    catalog table's files are written in its own folder, then its partitions are refreshed; it
    gains and widens columns as in :func:`append_table`. A missing table is created partitioned by
    ``partition_by``.
    """
    t = _as_target(target)
    if isinstance(t, JdbcTable):
        raise TypeError("a database target has no partitions; write one table per period instead")
    path = None
    if isinstance(t, CatalogTable):
        spark = df.sparkSession
        if not spark.catalog.tableExists(t.name):
            _write(df, t, "overwrite", partition_by=partition_by)
            return
        df = _conformed(df, t.name)
        path = _location(spark, t.name)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path or t.path)
    )
    if path:
        spark.catalog.recoverPartitions(t.name)
        spark.catalog.refreshTable(t.name)


def register_parquet_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Declares an unmanaged Parquet table over ``path`` without copying data.

    Creates the database if missing and replaces an earlier definition of the same name
    (dropping an unmanaged table leaves its files alone; a managed table is refused). With ``schema`` the columns,
    partition columns included, get exactly those types. Partitions already on storage
    are recovered, so the table returns every row right away.
    """
    _ensure_database(spark, name)
    _drop_definition(spark, name)
    location = path.replace("'", "\\'")
    if schema is None:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{parts} LOCATION '{location}'")
    if _is_partitioned(spark, name):
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def register_csv_table(spark: SparkSession, name: str, path: str, schema=None) -> DataFrame:
    """Declares an unmanaged CSV table with a header over ``path``.

    Without ``schema`` the column types are detected from the data.
    """
    _ensure_database(spark, name)
    _drop_definition(spark, name)
    options = {"header": "true", "escape": '"', "multiLine": "true"}
    if schema is None:
        options["inferSchema"] = "true"
        spark.catalog.createTable(name, path=path, source="csv", **options)
    else:
        spark.catalog.createTable(name, path=path, source="csv", schema=schema, **options)
    return spark.table(name)


def _drop_definition(spark: SparkSession, name: str) -> None:
    """Drops an unmanaged table's definition. A managed table would lose its data, so it is refused."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table with data of its own; drop it first or choose another name")
        spark.sql(f"DROP TABLE {name}")


def _ensure_database(spark: SparkSession, name: str) -> None:
    parts = name.split(".")
    if len(parts) >= 2:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {'.'.join(parts[:-1])}")


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))

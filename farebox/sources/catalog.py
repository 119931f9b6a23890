"""Reading named tables: the Spark catalog, or a database table over JDBC in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.sinks.tables import JdbcTable, Target, read_target


def scan_table(
    spark: SparkSession,
    target: Target,
    *,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    fetch_rows: int = 10_000,
) -> DataFrame:
    """Reads a catalog table by name, or a database table by connection.

    A JDBC read is one query on one connection unless it is split: with
    ``partition_column`` (numeric, date or timestamp) and its bounds, Spark issues
    ``num_partitions`` range queries in parallel (the bounds only set the stride; rows
    outside them are still read). Timestamps come back without a zone.
    """
    if not isinstance(target, JdbcTable):
        return read_target(spark, target)
    reader = (
        spark.read.format("jdbc")
        .options(**target.options())
        .option("preferTimestampNTZ", "true")
        .option("fetchsize", str(fetch_rows))
    )
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()

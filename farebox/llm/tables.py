"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox.session import new_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the table.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Parquet footers read by the executors: schema and row count of every file, no data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from farebox.session import ship_package


def _footers(batches):
    import pandas as pd
    import pyarrow.parquet as pq

    from farebox.sources.fetch import filesystem_path

    for batch in batches:
        prints, rows = [], []
        for path in batch["path"]:
            fs, inner = filesystem_path(path)
            with fs.open_input_file(inner) as f:
                meta = pq.read_metadata(f)
            prints.append("; ".join(f"{field.name}: {field.type}" for field in meta.schema.to_arrow_schema()))
            rows.append(meta.num_rows)
        yield pd.DataFrame({"path": batch["path"], "fingerprint": prints, "rows": rows})


def parquet_footers(spark: SparkSession, paths: Sequence[str], max_parallel: int = 64) -> dict[str, tuple[str, int]]:
    """``{path: (schema fingerprint, row count)}`` read from the Parquet footers by the executors.

    One small job however many files there are; only the footers are read.
    """
    ship_package(spark)
    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    tasks = max(1, min(len(paths), max_parallel, spark.sparkContext.defaultParallelism))
    found = listing.repartition(tasks).mapInPandas(
        _footers, "path string, fingerprint string, rows bigint"
    ).collect()
    return {r.path: (r.fingerprint, r.rows) for r in found}

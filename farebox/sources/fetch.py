"""Month manifests and fetching the files they name.

A manifest is a DataFrame with one row per dataset and month: the source URL, the file
name and the relative key where the copy is stored. Fetching runs on the executors:
the manifest is spread over tasks and each task streams its files from the URL into
shared storage, so no file passes through the driver.
"""

from __future__ import annotations

import re
import shutil
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.dates import month_range
from farebox.session import ship_package

FETCH_SCHEMA = "url string, path string, bytes bigint, status string, error string"
COPY_CHUNK_BYTES = 8 * 1024 * 1024
# A download that delivers nothing for this long fails instead of holding its task.
READ_TIMEOUT_SECONDS = 300
# At most this many files are fetched at once (and never more than the cluster's default
# parallelism), whatever the manifest size.
DEFAULT_MAX_PARALLEL_FETCHES = 64


@dataclass(frozen=True)
class SourceSpec:
    """Where one dataset's monthly files come from: ``<base_url>/<prefix>_<yyyy-MM><suffix>``.

    A month loaded into a database gets the table ``<table_prefix>_<yyyy_MM>``.
    """

    dataset: str
    base_url: str
    file_prefix: str
    suffix: str = ".parquet"
    table_prefix: str | None = None

    @property
    def month_table_prefix(self) -> str:
        return self.table_prefix or f"{self.dataset}_taxi"


def month_manifest(spark: SparkSession, specs: Sequence[SourceSpec], start: str, end: str) -> DataFrame:
    """``(dataset, period, file_name, url, key, table_name)`` for every dataset and month.

    ``start`` and ``end`` are ``yyyy-MM``, both included. Each dataset's URL is built
    from its own spec. ``key`` is ``<dataset>/<yyyy>/<file_name>`` and ``table_name``
    ``<table_prefix>_<yyyy_MM>``.
    """
    specs_df = spark.createDataFrame(
        [(s.dataset, s.base_url.rstrip("/"), s.file_prefix, s.suffix, s.month_table_prefix) for s in specs],
        "dataset string, base_url string, file_prefix string, suffix string, table_prefix string",
    )
    months = specs_df.select("*", F.explode(month_range(start, end)).alias("period"))
    file_name = F.concat(F.col("file_prefix"), F.lit("_"), F.date_format("period", "yyyy-MM"), F.col("suffix"))
    return months.select(
        "dataset",
        "period",
        file_name.alias("file_name"),
        F.concat(F.col("base_url"), F.lit("/"), file_name).alias("url"),
        F.concat(F.col("dataset"), F.lit("/"), F.date_format("period", "yyyy"), F.lit("/"), file_name).alias("key"),
        F.concat(F.col("table_prefix"), F.lit("_"), F.date_format("period", "yyyy_MM")).alias("table_name"),
    )


def _open_source(url: str):
    scheme = urllib.parse.urlparse(url).scheme
    if scheme in ("http", "https", "ftp", "file"):
        return urllib.request.urlopen(url, timeout=READ_TIMEOUT_SECONDS)
    fs, path = filesystem_path(url)
    return fs.open_input_stream(path)


def filesystem_path(location: str):
    """``(filesystem, path)`` for a path as Spark takes it (with or without a scheme), through ``pyarrow.fs``."""
    import pyarrow.fs as pafs

    scheme = urllib.parse.urlparse(location).scheme
    if scheme in ("", "file"):
        return pafs.LocalFileSystem(), re.sub("^(file:)?/+", "/", location)
    return pafs.FileSystem.from_uri(urllib.parse.quote(location, safe="/:@?&=%+,~"))


def _copy(url: str, dest: str) -> int:
    """Streams ``url`` to ``dest`` (any filesystem URI pyarrow knows) and returns the bytes written.

    The copy is written under a temporary name and moved into place when complete, so
    a failed download never replaces a good copy.
    """
    import pyarrow.fs as pafs

    fs, path = filesystem_path(dest)
    parent = path.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    partial = f"{path}.fetching-{uuid.uuid4().hex[:8]}"
    try:
        with _open_source(url) as src, fs.open_output_stream(partial) as out:
            shutil.copyfileobj(src, out, COPY_CHUNK_BYTES)
        fs.move(partial, path)
    except Exception:
        # The partial copy is this call's own file; the previous copy, if any, stays.
        if fs.get_file_info(partial).type != pafs.FileType.NotFound:
            fs.delete_file(partial)
        raise
    return fs.get_file_info(path).size


def _fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for url, dest in zip(batch["url"], batch["path"]):
            try:
                rows.append((url, dest, _copy(url, dest), "ok", None))
            except Exception as exc:
                rows.append((url, dest, None, "failed", f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(rows, columns=["url", "path", "bytes", "status", "error"]).astype({"bytes": "Int64"})


def fetch_files(
    spark: SparkSession,
    manifest: DataFrame,
    dest_root: str,
    *,
    allow_failures: bool = False,
    max_parallel: int = DEFAULT_MAX_PARALLEL_FETCHES,
) -> DataFrame:
    """Copies every manifest ``url`` to ``<dest_root>/<key>``: ``(url, path, bytes, status)``.

    ``bytes`` is the size of the stored copy. Each file is fetched exactly once per run:
    the result is checkpointed (into the session's shared checkpoint folder) as soon as
    the copies finish, so later use of it never repeats the downloads. By default any
    failed fetch fails the job, naming the URLs; with ``allow_failures`` such rows have
    status ``failed`` and null ``bytes``. A rerun overwrites the copies.
    """
    targets = manifest.select(
        "url", F.concat(F.lit(dest_root.rstrip("/") + "/"), F.col("key")).alias("path")
    )
    n = targets.count()
    if n == 0:
        return spark.createDataFrame([], FETCH_SCHEMA).drop("error")
    ship_package(spark)
    spread = targets.repartition(max(1, min(n, max_parallel, spark.sparkContext.defaultParallelism)))
    result = spread.mapInPandas(_fetch_batches, FETCH_SCHEMA).checkpoint(eager=True)
    if not allow_failures:
        failed = result.where(F.col("status") != "ok").select("url", "error").collect()
        if failed:
            names = "; ".join(f"{r.url} ({r.error})" for r in failed)
            raise RuntimeError(f"could not fetch {len(failed)} file(s): {names}")
    return result.drop("error")

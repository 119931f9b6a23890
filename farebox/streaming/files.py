"""Incremental loads of monthly trip files with Structured Streaming.

Both jobs read a folder as a file stream with a fixed schema and run with
``trigger(availableNow=True)``: every file present is processed, then the query stops.
Progress lives in the checkpoint folder, so the next run (after a stop, a crash or a
lost executor) resumes with exactly the files not yet committed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.dates import year_month_of

# The file source remembers every path it has read for this long; a file rewritten
# under a remembered name is never read again.
SEEN_FILES_MAX_AGE = "36500d"


def _file_stream(spark: SparkSession, source_dir: str, schema: T.StructType | str,
                 max_files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFileAge", SEEN_FILES_MAX_AGE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(source_dir)


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType | str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Starts loading the files not yet loaded and returns the running query.

    It stops by itself once every file present at its start is committed; stopping it
    earlier loses nothing, since the next start resumes from the checkpoint.
    """
    return (
        _file_stream(spark, source_dir, schema, max_files_per_batch)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output_dir)
    )


def ingest_new_files(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType | str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_batch: int | None = None,
) -> int:
    """Appends the rows of every file in ``source_dir`` not yet loaded to ``output_dir``.

    The file sink commits each micro-batch in its own log, so a restart neither loses
    nor repeats a file, and a run with no new files adds nothing. ``output_dir`` belongs
    to this job alone (readers use :func:`read_ingested`). A backlog is split into
    micro-batches of at most ``max_files_per_batch`` files, each committed on its own.
    Returns the number of rows added by this run.
    """
    before = _committed_files(spark, output_dir)
    query = start_ingest(spark, source_dir, schema, output_dir, checkpoint_dir, max_files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    # A query reports only its last batches, so the new files' footers tell the count.
    added = sorted(_committed_files(spark, output_dir) - before)
    return spark.read.parquet(*added).count() if added else 0


def _committed_files(spark: SparkSession, output_dir: str) -> set[str]:
    """The files that the sink has committed (none before its first batch)."""
    try:
        return set(read_ingested(spark, output_dir).inputFiles())
    except AnalysisException:
        return set()


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """The rows committed by :func:`ingest_new_files` (the sink's log hides partial files)."""
    return spark.read.parquet(output_dir)


def start_monthly_counts(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType | str,
    counts_dir: str,
    checkpoint_dir: str,
    ts: str = "tpep_pickup_datetime",
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Starts updating the per-month counts with the files not yet counted; returns the query.

    It stops by itself once every file present at its start is counted; stopping it
    earlier loses nothing, since the next start resumes from the checkpoint.
    """
    year, month = year_month_of(ts)
    counts = (
        _file_stream(spark, source_dir, schema, max_files_per_batch)
        .groupBy(year.alias("year_num"), month.alias("year_month"))
        .agg(F.count(F.lit(1)).alias("record_count"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{counts_dir.rstrip('/')}/batch_id={batch_id}")

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def monthly_counts_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType | str,
    counts_dir: str,
    checkpoint_dir: str,
    ts: str = "tpep_pickup_datetime",
    max_files_per_batch: int | None = None,
) -> None:
    """Keeps ``(year_num, year_month, record_count)`` per pickup month up to date.

    A streaming aggregate over the arriving files; its state (one row per month) lives
    in the checkpoint, so each file counts exactly once across stops and restarts. After
    each micro-batch the complete counts are written to ``counts_dir/batch_id=<n>``
    (overwritten if the batch is retried); :func:`read_monthly_counts` reads the latest.
    """
    query = start_monthly_counts(spark, source_dir, schema, counts_dir, checkpoint_dir, ts, max_files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_monthly_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The counts published by the latest micro-batch of :func:`monthly_counts_stream`
    (empty before any file has arrived)."""
    try:
        published = spark.read.parquet(counts_dir)
    except AnalysisException:
        return spark.createDataFrame([], "year_num bigint, year_month bigint, record_count bigint")
    latest = published.agg(F.max("batch_id").alias("_latest"))
    return published.join(F.broadcast(latest), F.col("batch_id") == F.col("_latest"), "left_semi").select(
        "year_num", "year_month", "record_count"
    )

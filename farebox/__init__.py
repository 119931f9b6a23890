"""farebox: taxi-trip ingestion and trip analytics on Apache Spark.

The package is organised the way a Spark job is read:

* ``farebox.functions``  column expressions (dates, periods, zone names, null tokens)
* ``farebox.operators``  DataFrame -> DataFrame building blocks (joins, aggregates, row index)
* ``farebox.sources``    readers: Parquet, CSV, catalog/JDBC tables, file fetching
* ``farebox.sinks``      writers: tables by catalog or JDBC, CSV/Parquet files, the partitioned lake
* ``farebox.plans``      the trip reports, data-quality reports and load jobs
* ``farebox.streaming``  incremental (file-stream) loads and running counts
* ``farebox.jobs``       every job as ``job(spark, tables_dir, ...)`` over a folder of tables
"""

__version__ = "0.1.0"

"""Command-line loader: full refresh of a trip table from trip files, then of the zone table.

The trip table is loaded first; if that fails the zones are not touched. The target is
the Spark catalog (``--database``) or a database reached by JDBC (``--jdbc-url``).
Prints one ``table_name rows`` line per written table. Sources with a web address (http, https, ftp or file)
are all downloaded first, to the session's shared folder.

    python -m farebox.cli --trips <parquet file, folder or address> --zones <zone lookup CSV or address> \\
        [--database trips_data_all | --jdbc-url jdbc:postgresql://host:5432/db --user u --password p] \\
        [--table-name yellow_taxi_trips] [--batch-rows 100000]
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from farebox.plans.downloads import load_from_urls
from farebox.plans.loads import ingest_trips_and_zones
from farebox.sinks.tables import DEFAULT_BATCH_ROWS, CatalogTable, JdbcTable, Target


# Sources that begin so are downloaded; Spark reads all others where they are.
WEB = ("http://", "https://", "ftp://", "file://")


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Load a trip file and the zone lookup into tables.")
    parser.add_argument("--trips", required=True, nargs="+", help="trip Parquet file(s), folder(s) or web address(es)")
    parser.add_argument("--zones", required=True, help="zone lookup CSV file or web address")
    parser.add_argument("--table-name", default="yellow_taxi_trips", help="trip table name")
    parser.add_argument("--zones-table", default="zones", help="zone table name")
    target = parser.add_mutually_exclusive_group()
    target.add_argument("--database", help="catalog database to write into")
    target.add_argument("--jdbc-url", help="JDBC URL of the database to write into")
    parser.add_argument("--user", help="database user (JDBC)")
    parser.add_argument("--password", help="database password (JDBC)")
    parser.add_argument("--driver", help="JDBC driver class, if the URL does not imply one")
    parser.add_argument("--batch-rows", type=int, default=DEFAULT_BATCH_ROWS, help="rows per insert batch (JDBC)")
    args = parser.parse_args(argv)
    args.from_web = {source.lower().startswith(WEB) for source in [*args.trips, args.zones]}
    if len(args.from_web) > 1:
        parser.error("give web addresses for all sources or for none")
    return args


def targets(args: argparse.Namespace) -> tuple[Target, Target]:
    """The trip and zone targets named by the arguments."""
    if args.jdbc_url:
        props = {k: v for k, v in (("user", args.user), ("password", args.password), ("driver", args.driver)) if v}
        props["batchsize"] = str(args.batch_rows)
        return JdbcTable(args.jdbc_url, args.table_name, props), JdbcTable(args.jdbc_url, args.zones_table, props)
    prefix = f"{args.database}." if args.database else ""
    return CatalogTable(prefix + args.table_name), CatalogTable(prefix + args.zones_table)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("farebox-ingest").getOrCreate()
    if args.database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {args.database}")
    trips_target, zones_target = targets(args)
    load = load_from_urls if True in args.from_web else ingest_trips_and_zones
    for row in load(spark, args.trips, args.zones, trips_target, zones_target).collect():
        print(row.table_name, row.rows)


if __name__ == "__main__":
    main()

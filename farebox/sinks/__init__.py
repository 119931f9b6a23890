"""Writers: catalog, JDBC and path tables, CSV and Parquet files, the partitioned lake."""

"""Readers: Parquet tables and feeds, CSV text, catalog and JDBC tables, manifests and fetched files."""

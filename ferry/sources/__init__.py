"""Readers and writers: parquet tables, delimited files, JDBC databases, catalog tables."""

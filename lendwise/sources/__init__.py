"""Readers and writers: Parquet and CSV files, JDBC tables, HTML pages, message feeds."""

"""Readers and writers: raw Parquet extracts, CSV dialects and JDBC."""

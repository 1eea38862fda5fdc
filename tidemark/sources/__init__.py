"""Readers: Parquet tables, change logs, text lines, message topics, JDBC."""

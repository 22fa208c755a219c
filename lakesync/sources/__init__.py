"""Readers: lake Parquet tables, landed JSON files, JDBC databases."""

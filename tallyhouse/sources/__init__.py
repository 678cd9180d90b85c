"""Readers and writers for feed files, Parquet tables, keyed tables and relational databases."""

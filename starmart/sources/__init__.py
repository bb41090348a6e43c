"""Readers and writers for raw CSV and JSON files, Parquet tables and the warehouse."""

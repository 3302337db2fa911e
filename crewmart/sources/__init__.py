"""Readers for source data: Parquet tables, change feeds and staged CSV and JSON files."""

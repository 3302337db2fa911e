"""Storage layer: atomically committed Parquet tables and scratch space."""

"""Corpus jobs. Each takes a SparkSession and a directory of ``NAME.parquet`` input tables."""

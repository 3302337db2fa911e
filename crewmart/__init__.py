"""A workforce data warehouse on Spark: file ingestion, a star schema, reports and maintenance."""

__version__ = "0.1.0"

"""Structured Streaming queries that ingest new files and change feeds into the warehouse."""

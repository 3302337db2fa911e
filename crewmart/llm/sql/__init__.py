"""DuckDB reference queries that the tests use to verify the output of selected corpus jobs."""

from pathlib import Path


def load_sql(name: str) -> str:
    """Read ``<name>.sql`` from this package."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")

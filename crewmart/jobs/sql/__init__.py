"""Reference DuckDB queries that define each job's expected output from the source tables.

The queries favor simplicity over performance, and the tests compare job output against them. Each
directory corresponds to the job module of the same name. A ``{{name}}`` placeholder expands to the
named statement as a subquery; statements used by multiple directories are in ``shared``.
"""

import re
from pathlib import Path

STATEMENT_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def load_statement(name: str) -> str:
    """Return the SQL in ``NAME.sql`` with placeholders expanded recursively."""
    template = STATEMENT_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )

"""Reference DuckDB SQL that computes each query's expected result from the input tables."""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_expected_sql(name: str) -> str:
    """Load a query's SQL, recursively inlining each {{other}} file reference as a subquery."""
    (path,) = SQL_FOLDER.rglob(f"{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", template
    )

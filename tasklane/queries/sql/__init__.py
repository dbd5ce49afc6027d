"""Independent DuckDB SQL reference implementations of the queries, over the exported tables.

Each statement is stored in a file named after its query. `{{name}}` expands to `shared/name.sql`.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load a query's SQL with its shared fragments expanded."""
    return expand_sql_fragments(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def load_statements() -> dict[str, str]:
    """Load the expanded SQL of every query that has a SQL file, keyed by query name."""
    names = sorted(
        file.name for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        name: load_statement(name)
        for name in (name.removesuffix(".sql") for name in names)
    }


def expand_sql_fragments(sql: str) -> str:
    """Replace each `{{name}}` placeholder with its shared SQL fragment."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: load_statement(f"shared/{match[1]}"),
        sql.strip(),
    )

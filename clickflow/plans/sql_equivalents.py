"""Reference SQL equivalents of the queries, in DuckDB's dialect.

Each query's SQL is stored in ``<query name>.sql`` next to its module. It references archive tables
by name and is written for clarity, not for scale; tests compare the query's output against it. A
``{{name}}`` placeholder expands to the contents of ``shared_sql/<name>.sql`` as a subquery.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).with_name("shared_sql")


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        expand_shared_sql(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def expand_shared_sql(statement: str) -> str:
    """Recursively replace ``{{name}}`` placeholders in ``statement`` with shared subqueries."""

    def load_subquery(match: re.Match) -> str:
        return f"(\n{expand_shared_sql((_SHARED_SQL_DIR / f'{match[1]}.sql').read_text(encoding='utf-8'))})"

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, statement)

"""Reference implementations of the queries in DuckDB SQL.

Each statement is stored under the query's name in its package's ``sql`` folder. The statements favour
readability over performance, share no code with the Spark jobs, and provide the expected results for tests.
They read views named after the input tables and may use the definitions in ``common_terms.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def sql_for(query: Callable) -> str | None:
    """Return the reference SQL for the query with default arguments, or None if it has no unique correct result."""
    path = files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"
    return with_common_terms(path.read_text()) if path.is_file() else None


def with_common_terms(sql: str) -> str:
    return f"{(files(__package__) / 'common_terms.sql').read_text()}SELECT * FROM (\n{sql}\n)"

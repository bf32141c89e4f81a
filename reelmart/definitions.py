"""Reference SQL implementations of the queries, for DuckDB.

Each `sql/<name>.sql` next to a query's module defines its expected result as simply as possible, ignoring
scalability. Tests validate the Spark code against it. `${other}` expands to another definition as a subquery.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

PACKAGE = Path(__file__).parent


def get_query_sql(query: Callable) -> str | None:
    """Return a query's reference SQL, or None if it has none. The SQL expects a view named after each input table."""
    path = (
        Path(inspect.getfile(inspect.unwrap(query))).parent
        / "sql"
        / f"{query.__name__}.sql"
    )
    return _expand_sql_template(path) if path.exists() else None


def get_sql_by_name(name: str) -> str:
    """Return the SQL for the named query or shared subquery."""
    (path,) = PACKAGE.glob(f"*/sql/{name}.sql")
    return _expand_sql_template(path)


def _expand_sql_template(path: Path) -> str:
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{get_sql_by_name(match[1])})",
        path.read_text(encoding="utf-8"),
    )

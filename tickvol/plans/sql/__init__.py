"""Reference implementations of the queries in DuckDB SQL, over views named after the tables.

The statements favour clarity over scalability, and tests compare the Spark results against them.
A ``{name}`` placeholder expands to ``name.sql`` or ``parts/name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def has_sql_definition(name: str) -> bool:
    """Return whether the query has reference SQL. Fitted models have no fixed result to define."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Return the fully expanded SQL for a query or shared subquery."""
    directory = _SQL_DIR if has_sql_definition(name) else _SQL_DIR / "parts"
    return expand_subqueries((directory / f"{name}.sql").read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Recursively replace each ``{name}`` placeholder in ``sql`` with its subquery."""
    return re.sub(r"\{([a-z_]+)\}", lambda match: f"(\n{statement(match[1])})", sql)

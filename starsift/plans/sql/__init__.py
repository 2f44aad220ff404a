"""Reference implementations of the named queries in DuckDB SQL.

The statements serve as executable specifications: they ignore scalability, share no code with the
Spark queries, and the tests compare the two. ``{{name}}`` expands to the parenthesized contents of
``name.sql``, here or in ``parts``; ``{{name column}}`` also substitutes ``column`` for ``$1``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: ([\w.]+))?\}\}")


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def render_sql(name: str, column: str = "") -> str:
    """Return a query's SQL with all includes expanded. It expects views named after the tables."""
    sql = (
        (_SQL_DIR if has_sql(name) else _SQL_DIR / "parts") / f"{name}.sql"
    ).read_text("utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"({render_sql(match[1], match[2] or '')})",
        sql.replace("$1", column),
    )

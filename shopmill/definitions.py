"""Reference SQL for each job's expected output, used as documentation and run on DuckDB in tests.

A job's definition lives at ``sql/<job>.sql`` in its package. A ``${name}`` placeholder includes
another definition, so shared logic such as the load text parsing rules is defined only once.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIRS = (files("shopmill.plans") / "sql", files("shopmill.streaming") / "sql")


def has_sql_definition(name: str) -> bool:
    return any((sql_dir / f"{name}.sql").is_file() for sql_dir in _SQL_DIRS)


def read_sql_definition(name: str) -> str:
    """Return the query with placeholders expanded. It reads views named after the shop's tables."""
    for sql_dir in _SQL_DIRS:
        path = sql_dir / f"{name}.sql"
        if path.is_file():
            sql = path.read_text(encoding="utf-8")
            return re.sub(
                r"\$\{(\w+)\}", lambda match: f"\n{read_sql_definition(match[1])}", sql
            )
    raise KeyError(f"{name} has no definition in SQL")

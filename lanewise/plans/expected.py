"""Reference DuckDB queries for expected plan results. Input tables must be registered as views of the same name."""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def expected_sql(name: str) -> str:
    """Load the SQL for a plan or shared step, recursively expanding each `{{other}}` include into a subquery."""
    file = _SQL_DIR / f"{name}.sql"
    template = (
        file if file.is_file() else _SQL_DIR / "shared" / f"{name}.sql"
    ).read_text("utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: subquery(match[1]), template)


def subquery(name: str) -> str:
    """Return the named query in parentheses for use as a subquery."""
    return f"(\n{expected_sql(name)})"


def plans_with_sql() -> list[str]:
    """Return the sorted names of plans that have a reference query."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )

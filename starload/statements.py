"""Reference SQL statements for the Spark queries.

Each package stores them in its ``sql`` directory, written in DuckDB's dialect against the input tables.
The tests validate the Spark queries against them. A statement may select from other statements by
name if it declares them as dependencies in a line such as ``-- uses: clean_expenses, dim_expense_type``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str) -> str:
    """Return the named statement as a self-contained query, including its dependencies."""
    return prepend_dependencies(_load_statements()[name])


def prepend_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as CTEs."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(sql: str) -> list[str]:
    names = [name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")]
    return [
        dependency
        for name in names
        for dependency in (*_resolve_dependencies(_load_statements()[name]), name)
    ]

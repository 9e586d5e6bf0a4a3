"""Reference implementations of the queries in DuckDB SQL, used by tests to compute expected results.

Statements live in ``<package>/sql/<name>.sql`` and read each feed through a view of the same name.
A ``-- needs: a, b as c`` directive prepends other statements as common table expressions (CTEs); ``as``
aliases a dependency to the name that a later statement expects.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether reference SQL exists for ``name``. Estimates and fitted models have none."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Load the named SQL statement with its dependencies resolved."""
    return complete(_SQL_FILES[name].read_text(encoding="utf-8"))


def complete(sql: str) -> str:
    """Prepend the transitive dependencies of ``sql`` as CTEs."""
    ctes = _resolve_dependencies(sql)
    cte_sql = ",\n".join(f"{alias} AS (\n{body})" for alias, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for dependency in ", ".join(_DEPENDENCY_PATTERN.findall(sql)).split(", "):
        if dependency:
            name, _, alias = dependency.partition(" as ")
            body = _SQL_FILES[name].read_text(encoding="utf-8")
            ctes |= _resolve_dependencies(body) | {alias or name: body}
    return ctes

"""Reference SQL for the named queries, used as documentation and to validate results with DuckDB.

Each package stores `sql/<name>.sql` next to its code. The SQL is written for clarity rather than
scalability. A `-- uses: a, b` directive includes other definitions as CTEs.
For approximate queries, the SQL returns the exact values or the rows used to validate the result.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions, including shared CTEs."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def _read_sql(name: str) -> str:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies = {}
    for directive in _USES_PATTERN.findall(sql):
        for name in directive.split(", "):
            dependencies |= _resolve_dependencies(_read_sql(name)) | {
                name: _read_sql(name)
            }
    return dependencies


def inline_dependencies(sql: str) -> str:
    """Prepend a query's transitive dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def get_query_sql(name: str) -> str:
    """Return a single SQL statement that computes a named query from the input tables."""
    return inline_dependencies(_read_sql(name))

"""DuckDB reference SQL used to independently verify the results of the built-in queries.

Each statement is stored in ``sql/<name>.sql`` next to the code it verifies and reads the input
tables as views. A ``-- uses: a, b`` directive includes other statements as CTEs.
"""

import re
from pathlib import Path

import statloom

_SQL_FILES = {
    path.stem: path for path in Path(statloom.__file__).parent.rglob("sql/*.sql")
}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the named SQL statement, including its dependencies."""
    return with_dependencies(_read_sql(name))


def with_dependencies(sql: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{_read_sql(name)})"
        for name in _resolve_dependencies(sql)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> list[str]:
    dependencies = []
    for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in directive.split(", "):
            dependencies += [*_resolve_dependencies(_read_sql(name)), name]
    return list(dict.fromkeys(dependencies))


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")

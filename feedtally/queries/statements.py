"""Reference SQL for the queries, written for DuckDB with the input tables registered as views.

Statements can reference the shared CTEs in `sql/common/` as if they were tables.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def statements() -> dict[str, str]:
    """Map each query name to its SQL statement, including the shared CTEs it depends on."""
    folder = files(__package__) / "sql"
    ctes = _read_sql_files(folder / "common")
    return {name: _complete(sql, ctes) for name, sql in _read_sql_files(folder).items()}


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    sql_files = (entry for entry in folder.iterdir() if entry.name.endswith(".sql"))
    return dict(
        sorted(
            (entry.name.removesuffix(".sql"), entry.read_text("utf-8"))
            for entry in sql_files
        )
    )


def _complete(sql: str, ctes: dict[str, str]) -> str:
    definitions = [
        f"{name} AS (\n{ctes[name]})"
        for name in dict.fromkeys(_resolve_dependencies(sql, ctes))
    ]
    if not definitions:
        return sql
    return "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM (\n{sql})"


def _resolve_dependencies(sql: str, ctes: dict[str, str]) -> list[str]:
    """Return the CTE names that `sql` references directly or transitively, in dependency order."""
    referenced = [
        name for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql) if name in ctes
    ]
    return [
        dependency
        for name in referenced
        for dependency in (*_resolve_dependencies(ctes[name], ctes), name)
    ]

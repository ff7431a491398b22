"""Reference implementations of the queries in DuckDB SQL. The tests compare the Spark results against them.

``NAME.sql`` defines the relation ``NAME`` in terms of the input tables and the other relations here. A
``-- let NAME = QUERY`` line overrides one of those relations with another query.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> set[str]:
    return {path.stem for path in _SQL_DIR.glob("*.sql")}


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the relation ``name``."""
    sql = _read_sql_file(name)
    return prepend_ctes(
        sql, **dict(re.findall(r"^-- let (\w+) = (.+)$", sql, re.MULTILINE))
    )


def prepend_ctes(query: str, **overrides: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as CTEs in a WITH clause."""
    relation_names = names()
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in relation_names and name not in ctes:
                body = overrides.get(name) or _read_sql_file(name)
                collect_dependencies(body)
                ctes[name] = f"{name} AS (\n{body}\n)"

    collect_dependencies(query)
    with_clause = ",\n".join(ctes.values())
    return f"WITH {with_clause}\nSELECT * FROM (\n{query}\n)" if with_clause else query


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")

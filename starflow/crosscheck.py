"""Reference SQL queries for validating each job's output against another engine.

Each package stores its queries in its ``sql`` directory. They use the DuckDB dialect and read views
named after the input tables. Two header directives are supported:

``-- uses: a, b``
    The query depends on ``a.sql`` and ``b.sql``, which are included as CTEs.
``-- open: c``
    The job also returns column ``c``, whose values are implementation-defined.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class Crosscheck:
    """A self-contained reference query and the job output columns it omits."""

    sql: str
    open_columns: tuple[str, ...]


def _parse_header(sql: str, directive: str) -> list[str]:
    return [
        name
        for line in re.findall(rf"^-- {directive}: (.*)$", sql, re.MULTILINE)
        for name in line.split(", ")
    ]


def load_crosschecks(*extra_dirs: Path) -> dict[str, Crosscheck]:
    """Load all reference queries, including those in ``extra_dirs``, keyed by file stem."""
    sql_dirs = [*Path(__file__).parent.glob("*/sql"), *extra_dirs]
    queries = {
        path.stem: path.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for path in sql_dir.glob("*.sql")
    }

    def resolve_deps(name: str) -> list[str]:
        return [
            dep
            for direct in _parse_header(queries[name], "uses")
            for dep in (*resolve_deps(direct), direct)
        ]

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{queries[cte]})"
            for cte in dict.fromkeys([*resolve_deps(name), name])
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {
        name: Crosscheck(build_query(name), tuple(_parse_header(sql, "open")))
        for name, sql in sorted(queries.items())
    }

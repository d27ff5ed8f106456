"""Reference SQL that defines the expected query results. The tests run it on DuckDB.

The statements favor clarity over scalability, using whole-group windows and self-joins.

A query's statement is ``sql/<query>.sql`` in its package. It selects from the input tables and
from the named CTEs in any package's ``sql/steps/``, which are prepended as needed. A line
``-- one_step := other_step`` overrides a CTE so that downstream CTEs read from another source.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def specifications() -> dict[str, str]:
    """Return self-contained reference SQL for each query that has it, keyed by query name."""
    ctes = _read_sql_files("*/sql/steps/*.sql")
    return {
        name: _prepend_ctes(sql, ctes)
        for name, sql in _read_sql_files("*/sql/*.sql").items()
    }


def with_ctes(statement: str) -> str:
    """Prepend the CTEs that the statement depends on."""
    return _prepend_ctes(statement, _read_sql_files("*/sql/steps/*.sql"))


def _read_sql_files(pattern: str) -> dict[str, str]:
    return {
        file.stem: file.read_text("utf-8")
        for file in sorted(_PACKAGE_DIR.glob(pattern))
    }


def _prepend_ctes(statement: str, ctes: dict[str, str]) -> str:
    overrides = re.findall(r"^-- (\w+) := (\w+)$", statement, re.MULTILINE)
    unvisited_ctes = ctes | {
        name: f"SELECT * FROM {source}\n" for name, source in overrides
    }
    ordered_ctes = []

    def add_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if (cte := unvisited_ctes.pop(name, None)) is not None:
                add_dependencies(cte)
                ordered_ctes.append(f"{name} AS (\n{cte})")

    add_dependencies(statement)
    if not ordered_ctes:
        return statement
    return "WITH " + ",\n".join(ordered_ctes) + f"\nSELECT * FROM (\n{statement})"

"""Reference implementations of the jobs in plain DuckDB SQL over the raw tables.

The statements are in the `sql` folder next to each job. They are written for clarity, not scale, and
share no code with the jobs, so tests can compare the two. A statement may select from other
statements, which it declares as dependencies with a `-- uses: a, b` line.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def build_statement(name: str, **table_overrides: str) -> str:
    """Build a self-contained query from `<name>.sql`, with its dependencies as CTEs.

    `table_overrides` maps raw table names to the statements that replace them.
    """
    ctes = {}
    for table, override in table_overrides.items():
        ctes |= {
            cte_name: _load_sql_files()[cte_name]
            for cte_name in _resolve_dependencies(override)
        }
        ctes[table] = f"FROM {override}"
    ctes |= {
        cte_name: _load_sql_files()[cte_name]
        for cte_name in _resolve_dependencies(name)
    }
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name` itself."""
    ordered = []
    for line in _load_sql_files()[name].splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                ordered += _resolve_dependencies(dependency.strip())
    return list(dict.fromkeys([*ordered, name]))

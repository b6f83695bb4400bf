"""Reference implementations of the plans in DuckDB SQL, over views named after the datasets.

The statements favor clarity over performance, and the tests compare the plans' results against
them. A ``-- uses: a, b`` directive includes the named CTEs from ``shared/``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _resolve_dependencies(sql: str, ctes: dict[str, str]) -> dict[str, str]:
    """Recursively add the CTEs that ``sql`` uses to ``ctes``, in dependency order."""
    for directive in _USES_PATTERN.findall(sql):
        for name in directive.split(", "):
            cte_sql = (files(__name__) / "shared" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            _resolve_dependencies(cte_sql, ctes).setdefault(name, cte_sql)
    return ctes


def statement(name: str) -> str:
    """Load the statement in ``<name>.sql`` and prepend the shared CTEs it depends on."""
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    ctes = [
        f"{cte_name} AS (\n{body})"
        for cte_name, body in _resolve_dependencies(sql, {}).items()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_statements() -> dict[str, str]:
    """Load all SQL statements, keyed by name."""
    names = [
        path.name[:-4]
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    ]
    return {name: statement(name) for name in sorted(names)}

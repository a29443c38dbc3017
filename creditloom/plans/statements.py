"""Assemble complete DuckDB statements from the ``.sql`` files next to the query modules.

Each file contains one SELECT and is named after its result. A ``-- uses: a, b`` line declares other files as
dependencies, which are included as CTEs. A ``{{name}}`` placeholder expands to that file's full statement, so
the enclosing file can run it against its own inputs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_statement(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Return the named query with its transitive dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependency in (
            " ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split()
        ):
            if dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = _PLACEHOLDER_PATTERN.sub(
            lambda match: load_statement(match[1]), sql
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )

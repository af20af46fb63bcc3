"""Reference DuckDB SQL statements that define each job's expected output from the input tables.

The statements live in the ``sql`` directories next to the jobs. They ignore scalability concerns, and the tests
compare job output against them. Within a statement, ``${name}`` references the result of another statement.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("plans", "streaming")
    for file in (resources.files("kerbside") / package / "sql").iterdir()
}


def list_statement_names() -> list[str]:
    """Return the names of all statements, including intermediate ones."""
    return sorted(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build a self-contained statement with its dependencies included as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
            ctes[cte_name] = re.sub(
                r"\$\{(\w+)\}", lambda match: add_cte(match[1]), sql
            )
        return cte_name

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )

"""DuckDB SQL reference implementations of the queries, run over the raw tables to verify results in tests.

Each file contains one ``SELECT`` and declares its dependencies in a ``-- uses: a, b`` line.
A ``{{a}}`` placeholder expands to a self-contained statement that reads the raw tables as defined in that scope.
"""

from __future__ import annotations

import re
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with all its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (
            resources.files(__name__)
            .joinpath(f"{cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            if dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = _PLACEHOLDER_PATTERN.sub(
            lambda match: build_statement(match[1]), sql
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"

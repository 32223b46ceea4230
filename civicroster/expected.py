"""Load the DuckDB reference SQL that defines each job's expected output independently of Spark.

Each statement is a ``.sql`` file next to the code it describes. It references raw feeds by name
and may reference another statement's result by that statement's file name.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_expected_sql(name: str) -> bool:
    return name in _load_statements()


def expected_sql(name: str) -> str:
    """Return the named statement with its dependencies included as CTEs."""
    return with_dependencies(_load_statements()[name])


def with_dependencies(sql: str, overrides: Mapping[str, str] | None = None) -> str:
    """Prepend the query's dependencies as CTEs; ``overrides`` adds or replaces statements."""
    statements = {**_load_statements(), **(overrides or {})}
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if name in statements and name not in dependencies:
                collect_dependencies(statements[name])
                dependencies[name] = statements[name]

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{query})" for name, query in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"

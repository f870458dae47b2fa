"""Reference SQL definitions for validating the reports on another engine.

Each report with an exactly specifiable result has a ``.sql`` file next to its code. The queries
target DuckDB, read views named after the source tables, and favour clarity over performance.
A ``-- uses: a, b`` directive includes the definitions ``a`` and ``b`` as CTEs.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def sql_definition(name: str) -> str:
    """Return a self-contained query for ``name``, with its dependencies inlined as CTEs."""
    query = _find_sql_files()[name].read_text(encoding="utf-8")
    dependencies = [
        dep.strip() for line in _USES_PATTERN.findall(query) for dep in line.split(",")
    ]
    if not dependencies:
        return query
    ctes = ",\n".join(f"{dep} AS (\n{sql_definition(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"

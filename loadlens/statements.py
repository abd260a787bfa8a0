"""Load the ``.sql`` files next to the jobs, each an independent reference implementation.

The queries run in DuckDB against views named after the input tables and are used to validate the
Spark jobs. A ``-- uses: a, b`` line makes the statements ``a`` and ``b`` available as CTEs.
"""

import re
from functools import cache
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Return the statement in ``NAME.sql`` as a single query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql(cte)})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def statement_files() -> dict[str, Path]:
    return {file.stem: file for file in sorted(Path(__file__).parent.rglob("*.sql"))}


def _read_sql(name: str) -> str:
    return statement_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep.strip()
        for line in _USES.findall(_read_sql(name))
        for dep in line.split(",")
    ]
    return list(
        dict.fromkeys(
            [*(cte for dep in direct_deps for cte in _resolve_dependencies(dep)), name]
        )
    )

"""Reference DuckDB SQL that defines each job's expected output.

A job's definition is in ``sql/<job>.sql`` next to its module. It is written for clarity, not speed,
and the tests compare the Spark output against it. A ``-- uses: a, b`` line includes the shared
queries ``atrium/sql/a.sql`` and ``b.sql``, or the definitions of other jobs, as CTEs.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def sql_definition(job: Callable) -> str | None:
    """Return the job's self-contained query over the table views, or None if it has no SQL form."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not path.exists():
        return None
    ctes: dict[str, str] = {}
    query = _load_definition(path, ctes)
    if not ctes:
        return query
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})"


def _load_definition(path: Path, ctes: dict[str, str]) -> str:
    """Read a SQL file and add the queries it uses to ``ctes`` in dependency order."""
    sql = path.read_text(encoding="utf-8")
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in dependencies.split(", "):
            if name not in ctes:
                ctes[name] = _load_definition(
                    next(_PACKAGE_DIR.glob(f"**/sql/{name}.sql")), ctes
                )
    return sql

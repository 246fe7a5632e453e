"""Reference DuckDB SQL queries that specify the expected output of each job.

A job's query is stored in ``sql/<job>.sql`` next to its module. Queries favor readability over scalability,
and the tests compare job output against them. A query may reference the source tables and, by name,
any other query in the library.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements in the library, keyed by name."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def build_standalone_sql(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as CTEs so that the query only requires the source tables."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in _TABLE_NAME.findall(query):
            if name in statements() and name not in dependencies:
                collect_dependencies(statements()[name])
                dependencies[name] = statements()[name]

    collect_dependencies(sql)
    ctes = ",\n".join(f"{name} AS (\n{query})" for name, query in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if dependencies else sql


def get_specification(job: Callable[..., object]) -> str | None:
    """Return a job's standalone reference query, or None if it has no SQL file.

    Jobs whose output cannot be fully expressed in SQL have no such file.
    """
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return build_standalone_sql(path.read_text("utf-8")) if path.exists() else None

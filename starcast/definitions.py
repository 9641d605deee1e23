"""Reference DuckDB SQL for the jobs, used by the tests to validate the Spark implementations.

Each query lives in the ``sql`` directory next to its job and runs against views of the stored
tables. A query can include another as a subquery by referencing ``@name``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_sql_names() -> list[str]:
    """Return the sorted names of all job queries and shared subqueries."""
    return sorted(_SQL_FILES)


def render_sql(name: str) -> str:
    """Return the named query with its ``@name`` references recursively expanded."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"@(\w+)", lambda match: f"(\n{render_sql(match[1])})", sql)

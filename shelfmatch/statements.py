"""Brute-force reference queries for the exact jobs, written in DuckDB SQL over the input tables.

The queries live in the ``sql`` directories next to the jobs. No job uses them: they define the expected
results that the tests compare against on small datasets.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    return sorted(path.stem for path in _PACKAGE.glob("*/sql/*.sql"))


def load_sql(name: str) -> str:
    """Load the SQL for a job or shared step, recursively inlining each ``@name`` reference."""
    (path,) = _PACKAGE.glob(f"*/sql/**/{name}.sql")
    return re.sub(
        r"@(\w+)",
        lambda match: "\n" + load_sql(match[1]),
        path.read_text(encoding="utf-8"),
    )

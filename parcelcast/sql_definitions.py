"""Reference queries in DuckDB SQL for the jobs that have an exact result. Tests compare job output against them.

The queries live in the ``sql`` directories next to the jobs, read the input tables as views, and can reference
each other as ``{{name}}``. They are written to be easy to verify on small data, not to be fast.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_JOB_PACKAGES = ("parcelcast.plans", "parcelcast.streaming")


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_statement_files())


def sql_definition(name: str) -> str:
    """Return the named SQL statement with its references recursively inlined as subqueries."""
    statement = _statement_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{sql_definition(match[1])})", statement
    )


def _statement_files() -> dict[str, Traversable]:
    sql_dirs = (files(package) / "sql" for package in _JOB_PACKAGES)
    return {
        entry.name.removesuffix(".sql"): entry
        for sql_dir in sql_dirs
        for entry in sql_dir.iterdir()
    }

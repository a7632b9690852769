"""Reference DuckDB queries that reproduce each job's output with its default arguments.

Each query is named after its job, is stored in the ``sql`` directory next to it and reads the raw
tables by name. The queries favour clear correctness over speed, and the tests validate the jobs
against them. A ``${name}`` placeholder expands to another job's query from the same directory.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable


def get_equivalent_sql(job: Callable) -> str | None:
    """Return the reference query for ``job``, or ``None`` if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_dir = resources.files(package) / "sql"
    return (
        _load_sql_statement(sql_dir, job.__name__)
        if (sql_dir / f"{job.__name__}.sql").is_file()
        else None
    )


def _load_sql_statement(sql_dir: Traversable, name: str) -> str:
    template = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: _load_sql_statement(sql_dir, match[1]), template
    )

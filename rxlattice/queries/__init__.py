"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new
scratch directory under ``spark.checkpoint.dir``, which exists for the lifetime of the application.
To customize paths or parameters, call the underlying job or report directly.
"""

from __future__ import annotations

import re
from importlib import resources


def duckdb_sql(name: str) -> str:
    """Return the named query's independent DuckDB SQL implementation over the input tables.

    In files under ``sql``, a ``${other}`` placeholder expands to ``other.sql`` as a subquery.
    """
    template = (
        resources.files(__name__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{duckdb_sql(match[1])})", template)

"""Reference queries for some jobs, written in DuckDB SQL over views named after the input tables.

The tests compare each job's output with its reference query. ``_shared.sql`` holds the common
table expressions used by the queries.
"""

from __future__ import annotations

from importlib.resources import files


def get_sql_statements() -> dict[str, str]:
    """Return the reference queries keyed by job name, with the shared CTEs prepended."""
    sql_dir = files(__name__)
    shared_ctes = (sql_dir / "_shared.sql").read_text()
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_ctes}SELECT * FROM (\n{file.read_text()})"
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql") and not file.name.startswith("_")
    }

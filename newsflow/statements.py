"""Reference SQL queries, in DuckDB's dialect, that define each job's expected output.

The queries are naive implementations that ignore scalability, and the tests validate the jobs against them.
Each is named after its job and lives in the ``sql`` directory next to it.
"""

from __future__ import annotations

from importlib import resources

_SHARED_VIEWS_FILE = "shared_views.sql"


def load_sql_statements() -> dict[str, str]:
    """Return one self-contained SQL statement per job. Each queries views named after the input tables."""
    package = resources.files("newsflow")
    shared_views_sql = (package / "plans" / "sql" / _SHARED_VIEWS_FILE).read_text(
        encoding="utf-8"
    )
    return {
        sql_file.name.removesuffix(
            ".sql"
        ): f"{shared_views_sql}\nSELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
        for folder in ("plans", "streaming")
        for sql_file in sorted(
            (package / folder / "sql").iterdir(), key=lambda item: item.name
        )
        if sql_file.name != _SHARED_VIEWS_FILE
    }

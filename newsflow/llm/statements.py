"""Reference DuckDB queries that define the output of corpus jobs. They read views named after the corpus tables."""

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"

EXACT_DUPLICATES_SQL = (_SQL_DIR / "exact_copies.sql").read_text(encoding="utf-8")
BENCHMARK_CONTAMINATION_SQL = (_SQL_DIR / "benchmark_leaks.sql").read_text(
    encoding="utf-8"
)

"""End-to-end jobs.  Each takes ``(spark, base_dir)``, where ``base_dir``
holds the domain tables as ``<name>.parquet`` datasets, and returns a
DataFrame; jobs that write take an output folder as well (by default a new
folder under the session's shared checkpoint folder)."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what a job returns, used to
    test the Spark plans.  The SQL reads the domain tables as views named
    after them."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))

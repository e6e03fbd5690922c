"""Named jobs over a folder of landed tables.

Each job takes ``(spark, root)`` where ``root`` holds one Parquet dataset per
landed table, and returns a lazy DataFrame.  Where a job's result can be
stated in SQL, the SQL sits beside it as ``<job>.sql`` (DuckDB dialect, one
view per landed table) and is used by the tests as an independent check.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The SQL statement of a job's result, read from ``<name>.sql`` beside the jobs."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

"""Reference SQL of the deterministic jobs, for checking them against DuckDB.

Each ``sql/<job>.sql`` file states the job's result in DuckDB SQL over the raw
tables, registered as views named ``flight_records``, ``flight_corrections``,
``carriers`` and ``delay_causes``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()

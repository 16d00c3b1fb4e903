"""Reference SQL (DuckDB dialect) of jobs whose result SQL can state exactly.

Each ``<job>.sql`` beside the job modules reads the stored tables as views
named after them; tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()

"""DuckDB reference SQL for the deterministic queries.

Each ``sql/<query>.sql`` file states what one query returns, over views named
``respondents``, ``sampling_frame`` and ``census_counts``.  The marker
``/*current*/`` is replaced by the shared CTEs of ``sql/_current.sql``
(current rows, cohorts, ages and the complete-case cohorts).  Tests run both
engines over the same tables and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
SHARED_MARKER = "/*current*/"


def reference_sql() -> dict[str, str]:
    shared = (SQL_DIR / "_current.sql").read_text()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        out[path.stem] = path.read_text().replace(SHARED_MARKER, shared)
    return out

"""Reference SQL for the registered jobs, for checking results with DuckDB.

Each ``<job>.sql`` file beside the plans states, over the stored tables
registered as views under their own names, the rows a job returns with its
fixed parameters.  The SQL is a plain row-by-row statement of the result and
is meant for testing at small scale; the jobs themselves are the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = tuple(Path(__file__).parent.parent / pkg / "sql" for pkg in ("plans", "sources", "streaming"))


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    out: dict[str, str] = {}
    for d in SQL_DIRS:
        for f in sorted(d.glob("*.sql")):
            out[f.stem] = f.read_text(encoding="utf-8")
    return out

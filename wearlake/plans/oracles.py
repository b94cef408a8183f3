"""Reference SQL for the jobs whose result SQL can state, run by the tests in
DuckDB over the landed tables (registered as views under their names).

Each file in the sql folder is named after the job it describes."""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def oracle_queries() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name)) as f:
                out[name[:-4]] = f.read()
    return out

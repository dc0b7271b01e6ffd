"""Reference SQL for the table jobs, one ``<job>.sql`` file per job.

Each file states a job's result in plain SQL over the tables (as views
named like the tables), written independently of the Spark plan.  The SQL
is DuckDB's dialect: it serves as a second implementation to compare the
Spark jobs against on small tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map job name -> SQL text for every ``.sql`` file of this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out

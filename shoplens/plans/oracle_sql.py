"""DuckDB statements that state what some jobs return.

Each ``sql/<name>.sql`` file computes the same result as the job of that name
with plain SQL over the stored tables (registered as views under their table
names). The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    folder = resources.files("shoplens.plans.sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load_sql(name: str) -> str:
    """The SQL statement of one job."""
    return resources.files("shoplens.plans.sql").joinpath(f"{name}.sql").read_text()

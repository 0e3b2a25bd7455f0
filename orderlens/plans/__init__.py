"""Query jobs.  Each public job takes (spark, root) and returns a DataFrame.

Next to a job's module lies ``<job>.sql``: the same question written as plain
SQL over the raw tables (registered as views under their table names), used
to check the Spark plan against an independent formulation.
"""

from __future__ import annotations

from importlib import resources


def checking_sql(name: str) -> str:
    """The plain-SQL formulation of job `name`."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def checked_jobs() -> list[str]:
    """Names of the jobs that have a plain-SQL formulation."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))

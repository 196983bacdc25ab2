"""DuckDB reference queries that the jobs are tested against.

Each query is an independent implementation of a job, stored in the ``sql`` directory next to it.
All queries build on the views in ``model/sql/shared_views.sql``.
"""

from __future__ import annotations

from importlib.resources import files

from tillwork.plans.catalog import Job


def read_job_sql(job: Job, name: str) -> str | None:
    """Read the named query from a job's ``sql`` directory, or return ``None`` if it is missing."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{name}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def build_expected_sql(job: Job, name: str | None = None) -> str | None:
    """Build the full reference query for a job, or for ``name`` in the same ``sql`` directory."""
    statement = read_job_sql(job, name or job.__name__)
    return statement and f"{shared_views()}SELECT * FROM (\n{statement})"


def shared_views() -> str:
    return (files("tillwork.model") / "sql" / "shared_views.sql").read_text("utf-8")

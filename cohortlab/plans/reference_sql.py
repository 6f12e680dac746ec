"""Reference SQL for the batch jobs, written independently in DuckDB's dialect.

Each ``sql/<job>.sql`` file states what the job of the same name returns,
over the raw exports registered as views under their table names.  The test
suite runs both and compares the rows; the SQL is never used to compute a
result in production.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "cohortlab.plans"


def names() -> list[str]:
    """Jobs that have reference SQL, sorted."""
    folder = resources.files(_PACKAGE).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text of one job."""
    return resources.files(_PACKAGE).joinpath("sql", f"{name}.sql").read_text()

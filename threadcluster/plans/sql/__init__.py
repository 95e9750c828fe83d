"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file computes, over the tables registered as views under
their own names, what the job of the same name returns.  The tests run them
on DuckDB and compare with the Spark jobs.  Jobs with iterative fits,
approximate answers or open orders inside a value have no file.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()

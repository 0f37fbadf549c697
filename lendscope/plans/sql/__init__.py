"""Reference SQL, one file per query, stating in plain SQL what each query returns.

The files are written for DuckDB over the input tables registered as views
under their own names; the test suite runs them beside the Spark jobs and
compares the results.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()

"""Reference SQL for the jobs, one file per job, in DuckDB's dialect.

Each file states what its job returns as a plain set-based query over the
input tables registered under their own names. The test suite runs it next to
the Spark job and compares the two results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))

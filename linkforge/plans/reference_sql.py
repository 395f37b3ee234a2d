"""Reference SQL (DuckDB dialect) stating the result of the exact table jobs.

Each statement reads the tables as views under their own names and computes
what the job of the same purpose returns; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of the reference statement ``<name>.sql`` kept beside the jobs."""
    return resources.files("linkforge.plans").joinpath(f"{name}.sql").read_text()

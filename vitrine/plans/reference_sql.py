"""Reference SQL of the queries, written for DuckDB over the input tables.

Each ``<query>.sql`` file beside the query modules states the query's result
independently of the Spark code, with the input tables as views under their own names.
The test suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_reference_sql() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))

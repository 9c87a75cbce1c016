"""Expected-result SQL of the reports, one ``<query>.sql`` file per query.

Each file states in plain SQL (DuckDB dialect) what its query returns, over
the stored tables registered as views under their own names.  They serve as
independent checks of the Spark jobs on small inputs; the jobs themselves
never run them.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Queries that have expected-result SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The expected-result SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

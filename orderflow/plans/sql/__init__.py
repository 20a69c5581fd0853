"""DuckDB SQL stating what a job returns, one ``<job>.sql`` file per job.

Each text runs over views named after the order-flow tables and gives the
exact rows of the job with the same data, column names and types; the test
suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()

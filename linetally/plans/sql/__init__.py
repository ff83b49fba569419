"""SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the raw tables as views named after them
(``book_lines``, ``movie_rows``, ``genome_lines``, ``edge_lines``) and
returns the same rows as the Spark query of that name.  The test suite runs
both and compares them; the files are not used by the queries themselves.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of the SQL file ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all SQL files."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))

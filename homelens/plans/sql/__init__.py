"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``NAME.sql`` file in this folder computes the result of the query ``NAME`` over
the landing tables registered as views under their own names. Tests run both and
compare; the statements are written independently of the Spark plans (range joins
instead of bucket arithmetic, plain windows instead of sub-bucketed ones).
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    """Map each query name to the text of its reference SQL file."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }

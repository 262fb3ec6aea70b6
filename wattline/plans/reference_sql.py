"""SQL statements of the queries, for checking them on another engine.

Each ``sql/<query>.sql`` file states, over the tables registered as views
under their own names, what the query of that name returns.  Queries whose
result depends on a trained model or an approximation have no statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every statement shipped with the package."""
    folder = resources.files("wattline.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }

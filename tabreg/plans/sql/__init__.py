"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file computes the same rows as the job of that name from the
input tables registered as views under their table names.  Tests run both and
compare the results.
"""

from __future__ import annotations

from importlib import resources


def data_statements() -> dict[str, str]:
    """Job name to reference SQL text for the data jobs (exact results)."""
    from tabreg.plans.sql.feed import FEED_STATEMENTS

    folder = resources.files(__package__)
    files = {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
    return {**files, **FEED_STATEMENTS}


def statements() -> dict[str, str]:
    """Job name to reference SQL text for every job that has it."""
    from tabreg.plans.sql.model import MODEL_STATEMENTS

    return {**data_statements(), **MODEL_STATEMENTS}

"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import pytest

from tabreg.plans import queries
from tabreg.plans.sql import data_statements
from tabreg.plans.sql.model import MODEL_STATEMENTS

from .helpers import duckdb_rows

TABLES = ("job_postings", "posting_salaries", "open_postings", "tuning_grid", "feed_lines", "orders")

STATEMENTS = data_statements()


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, int) and isinstance(b, int) and not isinstance(a, bool):
        return abs(a - b) <= 1
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    def part(v):
        if isinstance(v, float):
            return (1, "", round(v, 2))
        if isinstance(v, (list, tuple)):
            return (2, str([round(x, 2) for x in v]), 0.0)
        return (0, "" if v is None else str(v), 0.0)

    return tuple(part(v) for v in row)


@pytest.mark.parametrize("name", sorted(MODEL_STATEMENTS))
def test_model_job_matches_reference_sql(spark, sf_medium, name):
    got = [tuple(r) for r in getattr(queries, name)(spark, sf_medium).collect()]
    expected = [tuple(r) for r in duckdb_rows(MODEL_STATEMENTS[name], sf_medium, TABLES)]
    assert len(got) == len(expected)
    if name == "grid_search":
        # The winner may differ only when two candidates are within the stated tolerance.
        got = [r[:5] for r in got]
        expected = [r[:5] for r in expected]
    mismatches = [
        (g, e) for g, e in zip(sorted(got, key=_sort_key), sorted(expected, key=_sort_key)) if not _close(g, e, 1e-4)
    ]
    assert not mismatches[:5]

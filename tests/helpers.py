"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def as_multiset(rows, digits: int = 6) -> Counter:
    """Rows (tuples or Spark Rows) as a multiset, floats rounded."""
    return Counter(tuple(_norm(v, digits) for v in tuple(r)) for r in rows)


def duckdb_rows(sql: str, data_dir: str, tables: tuple[str, ...]):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def made_up_feed(weeks: int = 4, per_week: int = 30):
    """Feed rows made up for tests: one posting and one salary file a week, with corrections, late salaries and a repeat."""
    rng, rows, deliveries = random.Random(5), [], []
    header = "jobId,companyId,jobType,degree,major,industry,yearsExperience,milesFromMetropolis"
    pay = lambda key, years: f"JOB{key},{rng.choice([0, 60 + 3 * years, 61 + 3 * years, 70 + 3 * years])}"
    posting = lambda key, years: f"JOB{key},ORG{key % 3},{rng.choice(['Lead', 'SENIOR '])},MASTER,MATH,{rng.choice(['WEB', 'OIL'])},{years},{key % 17}"
    for week in range(weeks):
        landed = datetime.datetime(2026, 10, 6, tzinfo=datetime.timezone.utc) + datetime.timedelta(7 * week)
        new = range(per_week * week, per_week * (week + 1))
        old = [rng.randrange(per_week * week + 1) for _ in range(8)]
        deliveries.append((f"train_features_{landed:%Y-%m-%d}_0.csv", [header, *[posting(k, k % 11) for k in (*new, *old)]], landed))
        deliveries.append((f"train_salaries_{landed:%Y-%m-%d}_0.csv", ["jobId,salary", *[pay(k + 9, k % 11) for k in (*new, *old)]], landed))
    name, lines, landed = deliveries[0]
    deliveries.append((name, lines, landed + datetime.timedelta(30)))
    for name, lines, landed in deliveries:
        rows += [(len(rows) + i, name, i, line, landed) for i, line in enumerate(lines, 1)]
    return rows

"""The posting history against a plain version, merged in any order."""

from __future__ import annotations

import datetime
import random

import pytest

from tabreg.operators.history import merge_history
from tabreg.operators.upsert import latest_per_key, write_version

COLUMNS = "jobId string, pay int, town string, drop_date date, line_id bigint"


def day(n):
    return datetime.date(2026, 10, 1) + datetime.timedelta(n)


def plain_history(rows):
    last = {}
    for key, pay, town, date, line in rows:
        if key is not None and line > last.get((key, date), (None, -1))[1]:
            last[key, date] = ((pay, town), line)
    found = []
    for key in {k for k, _ in last}:
        states = [(d, last[k, d][0]) for k, d in sorted(last) if k == key]
        changes = [s for i, s in enumerate(states) if i == 0 or s[1] != states[i - 1][1]]
        found += [(key, *state, date, end) for (date, state), end in zip(changes, [d for d, _ in changes[1:]] + [None])]
    return sorted(found, key=repr)


def test_any_order_of_arrival_gives_the_same_history(spark, work_dir):
    rng = random.Random(2)
    rows = [(rng.choice("abcdefgh"), rng.choice([1, 2, None]), rng.choice(["x", None]), day(rng.randrange(9)), i) for i in range(150)]
    rows += [(None, 1, "x", day(0), 900), ("one", 5, "x", day(3), 901)]
    want = plain_history(rows)
    batches = {d: [r for r in rows if r[3].day % 4 == d] for d in range(4)}
    for name, order in {"forward": [0, 1, 2, 3], "mixed": [2, 0, 3, 1, 0]}.items():
        for d in order:
            found = merge_history(spark, spark.createDataFrame(batches[d], COLUMNS), f"{work_dir}/{name}", "jobId", ("pay", "town"))
        assert sorted((tuple(r) for r in found.collect()), key=repr) == want
    current = latest_per_key(spark.createDataFrame(rows, COLUMNS), "jobId", ("pay", "town")).select("jobId", "pay", "town")
    assert sorted(map(tuple, current.collect()), key=repr) == sorted((r[:3] for r in want if r[4] is None), key=repr)


def test_two_merges_at_once_are_noticed(spark, work_dir):
    table = spark.createDataFrame([("a", 1)], "k string, v int")
    write_version(spark, table, work_dir, 1)
    with pytest.raises(RuntimeError, match="at once"):
        write_version(spark, table, work_dir, 1)

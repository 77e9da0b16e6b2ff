"""Property tests: expressions against plain-Python versions on generated values."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabreg.functions.numeric import truncate_to_int
from tabreg.functions.text import normalize
from tabreg.operators.tuning import grid_search
from tabreg.operators.regression import Setting
from tabreg.sources.feed import split_fields
from tabreg.spec import TableSpec

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def reference_fields(line: str) -> list[str | None]:
    """Split at commas outside double quotes; drop quotes, a doubled quote is one quote; empty is null."""
    fields, raw, quoted, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(raw))
            raw = []
        else:
            raw.append(ch)
        i += 1
    fields.append("".join(raw))
    out = []
    for f in fields:
        value = "" if f == '""' else f.replace('""', "\ue000").replace('"', "").replace("\ue000", '"')
        out.append(value or None)
    return out


field = st.one_of(
    st.text(alphabet="ab \t", max_size=4),
    st.builds(lambda s: '"' + s.replace('"', '""') + '"', st.text(alphabet='ab,"', max_size=4)),
)
lines = st.lists(field, min_size=1, max_size=6).map(",".join)


@SETTINGS
@given(st.lists(st.floats(allow_nan=True, allow_infinity=True, width=64), min_size=1, max_size=200))
def test_truncation_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(truncate_to_int("x")).collect()]
    for v, g in zip(values, got):
        if math.isnan(v) or math.isinf(v) or not (-(2**31) <= math.trunc(v) <= 2**31 - 1):
            assert g is None
        else:
            assert g == math.trunc(v)


@SETTINGS
@given(st.lists(st.text(alphabet=" \t\r\x00\x1fAbC\xa0", max_size=6), min_size=1, max_size=200))
def test_normalize_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(normalize("s")).collect()]
    controls = "".join(chr(c) for c in range(0x21))
    assert got == [v.lower().strip(controls) for v in values]


def test_values_seen_only_in_validation_stay_unknown(spark):
    spec = TableSpec(key="k", categorical=("c",), numeric=("x",), required=("k",), label="label", raw_label="label")
    rows = [(f"k{i}", "a" if i % 2 else "b", float(i), float(2 * i), "fit") for i in range(40)]
    rows += [("v1", "only_validation", 1.0, 2.0, "validation"), ("v2", "a", 3.0, 6.0, "validation")]
    df = spark.createDataFrame(rows, "k string, c string, x double, label double, fit_side string")
    result = grid_search(df, [Setting(0.1, 0.0, True, 1)], spec, parallelism=1)
    assert sorted((r.rank, r.value) for r in result.vocabulary.table.collect()) == [(0, "a"), (1, "b")]
    encoded = {r.k: r.cVec for r in result.vocabulary.encode(df.where("fit_side = 'validation'")).collect()}
    assert encoded == {"v1": 2.0, "v2": 0.0}

"""Strict message parsing against a plain-Python statement of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from celltrace.functions.parsing import WHITESPACE_CHARS, parse_delimited
from celltrace.schemas import MESSAGE_FIELDS

INT_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def rule_field(text, type_name):
    if text is None:
        return None
    s = text.strip(WHITESPACE_CHARS)
    if type_name == "double":
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
            return None
        v = float(s)
        return v if math.isfinite(v) else None
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    lo, hi = INT_RANGES[type_name]
    return v if lo <= v <= hi else None


def rule_parse(line):
    parts = line.split(",") if line is not None else []
    def get(i):
        return parts[i] if i < len(parts) else None

    out = [rule_field(get(i), t) for i, (_, t) in enumerate(MESSAGE_FIELDS)]
    out.append(get(7) if get(7) is not None and get(7).strip(WHITESPACE_CHARS) not in ("", "timestamp") else None)
    return tuple(out)


# Made-up field values: valid numbers and the kinds of damage seen in feeds.
FIELD = st.one_of(
    st.integers(-(2**40), 2**40).map(str),
    st.floats(allow_nan=False, allow_infinity=False, width=64).map(lambda v: f"{v:.6f}"),
    st.sampled_from(["", " ", "\xa0", "12.0", "１２", "NaN", "1e999", "-1e999", "oops", "null", "--", " 42 ",
                     "+7", "007", "9223372036854775808", "2147483648", ".5", "5.", "1e5", "0x10", "Infinity"]),
)
CLOCK = st.one_of(
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 1, 1)).map(
        lambda d: d.strftime("%m-%d-%Y %H:%M:%S")),
    st.sampled_from(["01/02/2024 03:04:05", "02-30-2024 00:00:00", "2024-01-02 03:04:05", " 01-02-2024 03:04:05 ",
                     "", "timestamp", "13-01-2024 00:00:00"]),
)
LINE = st.one_of(
    st.tuples(st.lists(FIELD, min_size=7, max_size=7), CLOCK, st.lists(FIELD, max_size=2)).map(
        lambda p: ",".join(p[0] + [p[1]] + p[2])),
    st.lists(FIELD, min_size=0, max_size=9).map(",".join),
    st.none(),
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, min_size=50, max_size=150))
def test_parse_matches_plain_python_rules(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = {r["i"]: tuple(r)[1:] for r in parse_delimited(df, keep=["i"]).collect()}
    for i, line in enumerate(lines):
        assert got[i] == rule_parse(line), (line, got[i], rule_parse(line))

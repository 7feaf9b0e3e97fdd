"""Property tests: the line decoder and the window moments against plain-Python
statements of their rules, on generated (made-up) inputs."""

import math
import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gaitlab.operators import windows as W
from gaitlab.sources import feed as FD
from tests.helpers import close, readings

_INT = re.compile(r"-?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_reason(value):
    line = value[:-1] if value.endswith("\r") else value
    fields = line.split(",")
    if fields[0] == "Index":
        return "header"
    if len(fields) != 11:
        return "field_count"
    for f in fields[:3]:
        if not _INT.fullmatch(f) or not -(2 ** 63) <= int(f) < 2 ** 63:
            return "bad_number"
    for f in fields[3:6]:
        if not _DEC.fullmatch(f) or not math.isfinite(float(f)):
            return "bad_number"
    return None


number_text = st.one_of(
    st.integers(-10 ** 20, 10 ** 20).map(str),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.sampled_from(["", "abc", "1e5", "-0.5e-3", ".5", "5.", "+1", "1e400", "NaN", "12e+04"]),
)
text = st.text(alphabet="abcAB _-ú\r", max_size=6)
line = st.one_of(
    st.lists(number_text, min_size=6, max_size=6).flatmap(
        lambda nums: st.lists(text, min_size=4, max_size=6).map(
            lambda rest: ",".join(nums + rest + ["ACC"]))),
    st.lists(st.one_of(number_text, text), min_size=1, max_size=13).map(",".join),
    st.just("Index,Arrival_Time,Creation_Time,x,y,z,User,Model,Device,gt,Type\r"),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40))
def test_line_reasons_follow_the_rules(spark, values):
    lines = spark.createDataFrame(list(enumerate(values)), "line_no long, value string")
    got = {r["line_no"]: r["reason"] for r in FD.check_lines(lines).collect()}
    assert got == {i: expected_reason(v) for i, v in enumerate(values)}


def brute_force(xs):
    a = np.asarray(xs, dtype=float)
    n, m = len(a), a.mean()
    s2 = ((a - m) ** 2).mean()
    if s2 == 0:
        return None, None, s2, m
    z = (a - m) / math.sqrt(s2)
    return float((z ** 3).sum()), float((z ** 4).sum()), s2, m


axis_value = st.floats(-80, 80, allow_nan=False).map(lambda v: round(v, 3))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(axis_value, axis_value, axis_value), min_size=1, max_size=30))
def test_window_moments_match_brute_force(spark, xyz):
    rows = [(5_000 + i, x, y, z, "a", "s3_1", "walk") for i, (x, y, z) in enumerate(xyz)]
    got = W.window_features(readings(spark, rows), "full").first()
    assert got["n"] == len(xyz)
    for k, axis in enumerate("xyz"):
        skew, kurt, var, mean = brute_force([p[k] for p in xyz])
        assert close(got[f"mean_{axis}"], mean, rel=1e-9, abs_=1e-9)
        assert close(got[f"var_{axis}"], var, rel=1e-7, abs_=1e-9)
        if skew is None or var < 1e-9:
            continue
        assert close(got[f"skew_{axis}"], skew, rel=1e-6, abs_=1e-6)
        assert close(got[f"kurt_{axis}"], kurt, rel=1e-6, abs_=1e-6)

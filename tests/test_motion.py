"""Window sums, frequencies and pairs of single readings against plain versions.

The readings are made up for the tests.
"""

import math
import random

import pytest

from gaitlab.operators.frequencies import strongest_frequencies
from gaitlab.operators.pairing import pair_latest
from gaitlab.operators.readings import union_sensors
from gaitlab.operators.second_sums import features_from_sums, sums_per_second
from gaitlab.operators.windows import tagged_window_features
from gaitlab.functions.moments import feature_names
from tests.helpers import close, readings

NAN, INFINITE = math.nan, math.inf


def _walk(spark, seed, n=400):
    """Uneven times over some minutes, two phones, constant stretches, copies and unusable rows."""
    draw = random.Random(seed)
    rows = []
    for _ in range(n):
        t, phone = draw.randrange(-20_000, 130_000), draw.choice(["m_1", "m_2"])
        constant = t < 0
        rows.append((t, 9.81 if constant else draw.gauss(9.81, 0.01), draw.random(), draw.choice([0, 1]), "a", phone, draw.choice(["walk", "sit"])))
    rows += [(500, None, 1, 1, "a", "m_1", "sit"), (500, NAN, 1, 1, "a", "m_1", "sit"), (500, 1, INFINITE, 1, "a", "m_1", "sit"), (500, 1, 1, 1, "a", "m_1", "null")]
    return readings(spark, rows + rows[:30])


@pytest.mark.parametrize("length", [1, 7, 60])
def test_merged_sums_equal_features_of_the_readings(spark, length):
    tagged = union_sensors(_walk(spark, 1), _walk(spark, 2))
    finite = tagged.where("x is null or (not isnan(x) and abs(y) < double('inf'))")
    keys = ["sensor", "window_start_ms", "user_id", "device", "gt"]
    columns = ["n", *feature_names("full")]
    want = {tuple(r[k] for k in keys): [r[c] for c in columns] for r in tagged_window_features(finite, width_ms=1000 * length).collect()}
    merged = features_from_sums(sums_per_second(tagged), [length, 2 * length]).where(f"length_s = {length}")
    got = {tuple(r[k] for k in keys): [r[c] for c in columns] for r in merged.collect()}
    assert got.keys() == want.keys() and len(got) > 1
    assert all(close(got[key], want[key], rel=1e-7, abs_=1e-7) for key in want)


def test_window_lengths_are_whole_seconds(spark):
    sums = sums_per_second(union_sensors(_walk(spark, 1, 1), _walk(spark, 1, 1)))
    for lengths in ([], [0], [1.5]):
        with pytest.raises(ValueError, match="whole numbers"):
            features_from_sums(sums, lengths)


@pytest.mark.parametrize("rate", [5, 17, 50, 200])
def test_two_steps_a_second_at_any_sampling_rate(spark, rate):
    height = lambda t: 3 * math.sin(2 * math.pi * 2 * t)
    rows = [(round(1000 * i / rate), height(round(1000 * i / rate) / 1000) + 9.81, 5, -height(i / rate), "a", "m_1", "walk") for i in range(10 * rate)]
    acc = readings(spark, rows)
    found = strongest_frequencies(union_sensors(acc, acc.limit(1))).orderBy("sensor").collect()
    assert (found[0].freq_x, found[0].freq_z, found[0].freq_y, found[0].amp_y) == (2, 2, None, None)
    assert found[0].amp_x == pytest.approx(3, rel=0.01)
    assert (found[1].sensor, found[1].n, found[1].freq_x) == ("GYR", 1, None)


def test_frequencies_of_uneven_and_repeated_readings(spark):
    acc = _walk(spark, 5)
    windows = {}
    for r in acc.collect():
        if r.x is not None and math.isfinite(r.x) and math.isfinite(r.y) and r.gt != "null":
            windows.setdefault((r.arrival_ms // 10_000 * 10_000, r.device, r.gt), []).append(r)
    found = {(r.window_start_ms, r.device, r.gt): r for r in strongest_frequencies(union_sensors(acc, acc.limit(0))).collect()}
    assert found.keys() == windows.keys()
    for key, rows in windows.items():
        n, values = len(rows), [r.x for r in rows]
        mean, strength = sum(values) / n, {}
        for k in range(1, min(100, n // 2) + 1):
            turns = [2 * math.pi * k / 10 * (r.arrival_ms - key[0]) / 1000 for r in rows]
            strength[k / 10] = 2 / n * math.hypot(*(sum((v - mean) * f(turn) for v, turn in zip(values, turns)) for f in (math.cos, math.sin)))
        if min(values) == max(values) or not strength:
            assert found[key].freq_x is None
        else:
            assert found[key].amp_x == pytest.approx(max(strength.values()), abs=1e-9)
            assert strength[found[key].freq_x] == pytest.approx(found[key].amp_x, abs=1e-9)


def test_pairs_equal_a_search_of_all_readings(spark):
    acc, gyr = _walk(spark, 3), _walk(spark, 4, 60)
    # a long pause, equal times, and a partner exactly as old as allowed
    gyr = gyr.where("arrival_ms not between 30000 and 70000").union(readings(spark, [(30_000, 1, 1, 1, "a", "m_1", "sit"), (30_000, 2, 2, 2, "a", "m_1", "sit")]))
    acc = acc.union(readings(spark, [(40_000, 1, 1, 1, "a", "m_1", "sit"), (40_001, 1, 1, 1, "a", "m_1", "sit")]).selectExpr("idx + 1000 as idx", *acc.columns[1:]))
    usable = lambda rows: [r for r in rows.collect() if None not in (r.x, r.y) and math.isfinite(r.x) and math.isfinite(r.y)]
    want = {}
    for r in usable(acc):
        near = [(g.arrival_ms, g.idx) for g in usable(gyr) if g.device == r.device and 0 <= r.arrival_ms - g.arrival_ms <= 10_000]
        want[r.idx] = max(near)[1] if near else None
    found = pair_latest(acc.union(acc), gyr.union(gyr)).collect()
    assert len(found) == len(want) and {r.idx: r.gyr_idx for r in found} == want
    assert want[1000] == 1 and want[1001] is None
    assert all((r.gap_ms is None) == (r.gyr_x is None) == (r.gyr_idx is None) for r in found)

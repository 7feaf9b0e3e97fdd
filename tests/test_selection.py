"""Parameter choice by user, replacing models, drift and sessions, on made-up readings."""

import os
import random

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from gaitlab.operators import learning as L
from gaitlab.operators.readings import tag_sensor, union_sensors
from gaitlab.operators.sessions import recorded_sessions
from gaitlab.plans import monitoring, selection
from gaitlab.plans.training import prepare_examples
from gaitlab.streaming import live as LV
from gaitlab.streaming import sinks as SK
from gaitlab.streaming.sessions import live_sessions
from tests.helpers import readings
from tests.test_streaming import _line, _stream, _write_batch

LABELS = ["walk", "sit"]


def _recordings(spark, users, windows=6, spread=None):
    """Some windows of each user, walking with wide and sitting with narrow swings."""
    draw, rows = random.Random(6), []
    for user in users:
        for window in range(windows):
            gt = LABELS[window % 2]
            width = (spread or {"walk": 3, "sit": 0.2})[gt]
            rows += [(10_000 * window + 900 * i, *(draw.gauss(0, width) for _ in "xyz"), user, "m_1", gt) for i in range(10)]
    return readings(spark, rows)


def test_every_user_is_judged_by_a_model_that_has_not_seen_them(spark, scratch):
    acc = _recordings(spark, "abcde")
    found = selection.tune_on_users(spark, acc, acc, LABELS, f"{scratch}/model", DecisionTreeClassifier(), [{"maxDepth": 1}, {"maxDepth": 4}]).collect()
    assert len(found) == 10 and {r.fold for r in found} == {0, 1, 2}
    assert len({(r.user_id, r.fold) for r in found}) == 5 and len({r.maxDepth for r in found if r.chosen}) == 1
    assert all(r.examples == 6 and r.correct >= 5 for r in found)
    model = L.load_model(spark, f"{scratch}/model", expect_profile="full")
    _, examples = prepare_examples(spark, acc, acc, "full")
    assert model.transform(examples).where("predicted_label = string_label").count() >= 29
    assert {r.fold for r in selection.user_folds(examples.where("user_id < 'c'")).collect()} == {0, 1}
    with pytest.raises(ValueError, match="two users"):
        selection.user_folds(examples.where("user_id = 'a'"))


def test_only_a_better_model_replaces_the_current_one(spark, scratch):
    known = _recordings(spark, "abc")
    _, old = prepare_examples(spark, known, known, "full")
    # the new group moves the other way round
    other = _recordings(spark, "xyz", 20, {"walk": 0.2, "sit": 3})
    _, new = prepare_examples(spark, other, other, "full")
    root = f"{scratch}/models"
    assert selection.current_version(spark, root) == 0
    rows = {r.model: r for r in selection.retrain(spark, old, new, LABELS, root).collect()}
    assert rows["candidate"].kept and not rows["current"].kept and rows["candidate"].correct > rows["current"].correct
    assert rows["candidate"].train_examples - rows["current"].train_examples + rows["current"].test_examples == new.count()
    rows = {r.model: r.kept for r in selection.retrain(spark, old, old, LABELS, root).collect()}
    assert rows == {"current": True, "candidate": False} and selection.current_version(spark, root) == 2
    os.makedirs(f"{root}/version=3")  # a run that failed while saving
    assert selection.load_current(spark, root, expect_profile="full").labels == LABELS


def test_drift_is_the_largest_difference_of_shares(spark, scratch):
    draw = np.random.default_rng(1)
    frame = lambda n, shift: spark.createDataFrame([(float(a), float(b), 5.0) for a, b in zip(draw.normal(size=n), draw.integers(0, 3, n) + shift)], "a double, b double, c double")
    old, path = frame(3000, 0).checkpoint(), f"{scratch}/drift"
    monitoring.save_distribution(old, path)
    found = lambda live: {r.feature: r.distance for r in monitoring.drift(live, path).collect()}
    assert found(old) == {"a": 0, "b": 0, "c": 0}
    assert found(old.selectExpr("a + 100 as a", "b - 3 as b", "c + 0.1 as c")) == {"a": 1, "b": 1, "c": 1}
    live = frame(500, 1).checkpoint()
    for name, distance in found(live).items():
        one, two = (np.sort([r[0] for r in side.select(name).collect()]) for side in (old, live))
        both = np.concatenate([one, two])
        exact = np.abs(np.searchsorted(one, both, "right") / len(one) - np.searchsorted(two, both, "right") / len(two)).max()
        assert distance == pytest.approx(exact, abs=0.005)
    assert found(old.limit(0)) == {"a": None, "b": None, "c": None}
    monitoring.save_distribution(old.limit(0), f"{scratch}/none")
    assert {r.distance for r in monitoring.drift(old, f"{scratch}/none").collect()} == {None}


def test_stored_and_live_sessions_are_the_same(spark, scratch):
    times = [100_000, 110_000, 119_999, 130_000, 150_000, 150_000, 900_000]
    rows = [(t, 1, 2, 3, "a", "d_1", "walk") for t in times]
    acc, gyr = readings(spark, rows), readings(spark, [(125_000, 1, 2, 3, "a", "d_1", "sit"), (300_000, None, 2, 3, "a", "d_1", "sit")])
    stored = {tuple(r) for r in recorded_sessions(union_sensors(acc, gyr)).collect()}
    assert stored == {("a", "d_1", 100_000, 130_000, 4, 1), ("a", "d_1", 150_000, 150_000, 2, 0), ("a", "d_1", 900_000, 900_000, 1, 0)}
    feed, out, ck = (os.path.join(scratch, name) for name in ("feed", "out", "ck"))
    os.makedirs(feed)
    for at, lines in enumerate([[_line(i, t) for i, t in enumerate(times[:3])], [_line(9, 125_000, "GYR")] + [_line(i, t) for i, t in enumerate(times[3:])]]):
        _write_batch(spark, feed, f"b{at}", lines)
        SK.run_append(live_sessions(LV.used_lines(_stream(spark, feed))), out, ck).awaitTermination()
    live = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert len(live) == 2 and set(live) == {row for row in stored if row[2] < 900_000}
    assert recorded_sessions(tag_sensor(acc.limit(0), "ACC")).count() == 0

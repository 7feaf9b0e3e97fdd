"""Nearest vectors and similar windows against a comparison of all pairs.

Vectors and readings are made up for the tests.
"""

import random

import numpy as np
import pytest

from gaitlab.operators.neighbours import nearest_vectors
from gaitlab.plans.motion import similar_examples, similar_windows

EXAMPLE = "window_start_ms long, user_id string, device string, gt string, features array<double>"


def _distances(points):
    apart = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    np.fill_diagonal(apart, np.inf)
    return apart


def test_neighbours_among_many_groups_and_copies(spark):
    draw = np.random.default_rng(5)
    centres = draw.random((12, 30))
    points = centres[draw.integers(0, 12, 3000)] + draw.normal(0, 0.05, (3000, 30))
    points[:1000] = points[0]  # a third of all rows are equal
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<double>")
    found = {r.id: r.near for r in nearest_vectors(vectors, leaf_rows=250, group_rows=600).collect()}
    apart = _distances(points)
    limit = np.sort(apart, axis=1)[:, 9]
    right = 0
    for i, near in found.items():
        assert len({n.id for n in near}) == 10 and i not in {n.id for n in near}
        assert [n.distance for n in near] == sorted(n.distance for n in near)
        assert all(n.distance == pytest.approx(apart[i, n.id], abs=1e-12) for n in near)
        right += sum(n.distance <= limit[i] + 1e-12 for n in near)
    assert len(found) == 3000 and right >= 0.9 * 30_000


@pytest.mark.parametrize("n", [0, 1, 2, 11, 40])
def test_few_examples_are_compared_exactly(spark, n):
    draw = random.Random(n)
    rows = [(10_000 * i, "a", "m_1", "walk", [draw.random(), 7.0, 1000 * draw.random()]) for i in range(n)]
    found = similar_examples(spark.createDataFrame(rows, EXAMPLE)).collect()
    assert len(found) == n * min(10, max(n - 1, 0))
    if n < 2:
        return
    points = np.array([r[4] for r in rows])[:, [0, 2]]
    apart = _distances((points - points.min(axis=0)) / np.ptp(points, axis=0))
    want = np.sort(apart, axis=1)
    for r in found:
        i, j = r.window_start_ms // 10_000, r.near_window_start_ms // 10_000
        assert r.distance == pytest.approx(apart[i, j]) == pytest.approx(want[i, r["rank"] - 1])


def test_similar_windows_of_recordings(spark, sf001):
    found = similar_windows(spark, sf001).toPandas()
    key = ["window_start_ms", "user_id", "device", "gt"]
    sizes = found.groupby(key).size()
    assert len(sizes) > 20 and (sizes == 10).all()
    assert not found.duplicated([*key, *[f"near_{c}" for c in key]]).any()
    assert (found["gt"] == found["near_gt"]).mean() > 0.8  # like motion, like label

"""Clustering against a plain version in whole numbers."""

import hashlib
import math
import random

import pytest

from gaitlab.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, shard string"


def _vectors():
    draw = random.Random(3)
    usable = [[round(draw.gauss(centre, 0.2), 2) for _ in range(5)] for centre in (-1, 0, 2) for _ in range(30)]
    usable += [usable[0]] * 40 + [[0.0] * 5]
    return usable, [None, [], [1.0] * 4, [1.0] * 6, [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf] * 5]


def _expected(vectors, count, rounds):
    grid = [[math.floor(256 * value) for value in row] for row in vectors]
    order = sorted(range(len(grid)), key=lambda at: hashlib.sha256(f"2:{at}".encode()).hexdigest())
    centroids = [grid[at] for at in order[:count]]
    for step in range(rounds + 1):
        distances = [[sum((a - b) ** 2 for a, b in zip(row, one)) for one in centroids] for row in grid]
        labels = [row.index(min(row)) for row in distances]
        for cluster in range(len(centroids) if step < rounds else 0):
            members = [row for row, label in zip(grid, labels) if label == cluster]
            if members:
                centroids[cluster] = [sum(column) // len(members) for column in zip(*members)]
    return {at: (label, min(row)) for at, (label, row) in enumerate(zip(labels, distances))}, centroids


@pytest.mark.parametrize("columns", [1, 2, 64])
def test_clusters(spark, columns):
    import numpy as np

    usable, odd = _vectors()
    # shortest floats first, so that both versions read the same numbers
    rows = [(at, [float(np.float32(value)) for value in row], "own", "own") for at, row in enumerate(usable)]
    vectors = spark.createDataFrame(rows + [(None, row, None, None) for row in odd], SCHEMA)
    found, centroids = cluster_vectors(vectors, count=6, dimensions=5, rounds=3, columns=columns)
    expected, places = _expected([row[1] for row in rows], 6, 3)
    assert {row.vec_id: (row.cluster, row.distance) for row in found.collect()} == expected
    assert centroids.tolist() == places


def test_few_vectors_none_at_all_and_repeated_ids(spark):
    rows = [(1, [0.0, 1.0], None, None), (1, [0.0, 1.0], None, None), (None, [9e9, 1.0], None, None)]
    found, centroids = cluster_vectors(spark.createDataFrame(rows, SCHEMA), count=9, dimensions=2)
    assert sorted((row.vec_id or 0, row.cluster, row.distance) for row in found.collect()) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert len(centroids) == 3
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), count=9, dimensions=2)[0].count() == 0

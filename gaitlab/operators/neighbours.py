"""Nearest neighbours of vectors, found with trees of random splits.

Each tree halves the vectors again and again, across the line between two of them, until
few are left together; those are compared with one another. Near vectors can part at one
tree's border, so several trees are searched and their findings merged.

The upper splits of a tree are learned from a sample and deal all vectors into groups that
each fit into a task; the lower ones are made there, from the group's own vectors. Equal
vectors, however many, are split like others: a tiny random coordinate tells them apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES = 16
LEAF_ROWS = 1000
GROUP_ROWS = 50_000
SAMPLE_ROWS = 500_000
SAMPLED_PER_GROUP = 50
TIE_BREAK = 1e-9


def _points(rows: pa.RecordBatch | pa.Table, seed: int) -> np.ndarray:
    """Vectors as rows of a matrix, with a last coordinate that depends on id and seed alone."""
    vectors = rows["vector"].combine_chunks() if isinstance(rows, pa.Table) else rows["vector"]
    ids = rows["id"].to_numpy(zero_copy_only=False).astype(np.uint64)
    mixed = (ids + np.uint64(seed + 1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    return np.column_stack([values, (mixed >> np.uint64(11)) * (TIE_BREAK / 2**53)])


def _split(points: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, float, np.ndarray]:
    """A direction between two random points, the median along it, and who lies below."""
    one, other = points[draw.choice(len(points), 2, replace=False)]
    direction = one - other
    direction /= max(np.linalg.norm(direction[:-1]), TIE_BREAK)
    direction[-1] = 1
    along = points @ direction
    middle = float(np.median(along))
    return direction, middle, along < middle


def _grow(points: np.ndarray, most: int, draw: np.random.Generator) -> tuple | None:
    """Splits (direction, middle, below, above) until no part of points exceeds most."""
    if len(points) <= most:
        return None
    direction, middle, below = _split(points, draw)
    return direction, middle, _grow(points[below], most, draw), _grow(points[~below], most, draw)


def _parts(tree: tuple | None, points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """The rows that reach each end of a tree, in one order for all calls."""
    if tree is None:
        yield rows
        return
    direction, middle, low, high = tree
    below = points[rows] @ direction < middle
    yield from _parts(low, points, rows[below])
    yield from _parts(high, points, rows[~below])


def _nearest(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each point the k nearest others (fewer if there are fewer) and their distances."""
    k = min(k, len(points) - 1)
    squares = (points * points).sum(axis=1)
    apart = squares[:, None] + squares - 2 * (points @ points.T)
    np.fill_diagonal(apart, np.inf)
    near = np.argpartition(apart, k - 1, axis=1)[:, :k] if k else np.empty((len(points), 0), np.int64)
    exact = np.zeros(near.shape)
    for column in points.T:  # one order of adding, so all trees get the same distance for a pair
        exact += (column[:, None] - column[near]) ** 2
    return near, np.sqrt(exact)


def nearest_vectors(vectors: DataFrame, k: int = 10, trees: int = TREES, leaf_rows: int = LEAF_ROWS,
                    group_rows: int = GROUP_ROWS, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The k nearest other vectors of each vector by Euclidean distance.

    ``vectors`` has a unique long ``id`` and ``vector``, arrays of one length of finite
    numbers; it is read several times, so pass a checkpoint. Result: ``id`` and ``near``, an
    array of (distance, id) from near to far. It has fewer than k entries only if there are
    not enough vectors. Distances are exact. Up to ``leaf_rows`` vectors the search is too;
    beyond, more trees or larger leaves find more of the true neighbours.

    The upper splits are learned from at most about ``sample_rows`` vectors, which is
    ``SAMPLED_PER_GROUP`` for each group of ``group_rows``; with more groups than that
    allows, groups grow instead.
    """
    if k < 1 or trees < 1 or leaf_rows <= 2 * k or group_rows < leaf_rows:
        raise ValueError("k and trees must be positive, leaf_rows above 2 * k and group_rows no less")
    total = vectors.count()
    groups = min(-(-total // group_rows), sample_rows // SAMPLED_PER_GROUP)
    if total <= leaf_rows:
        trees = 1
    tops: list[tuple | None] = [None] * trees
    if groups > 1:
        share = int(1_000_000_000 * min(1.0, groups * SAMPLED_PER_GROUP / total))
        sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000_000)) < share).select("id", "vector").toArrow()
        most = max(-(-sample.num_rows // groups), 2 * k)
        tops = [_grow(_points(sample, seed), most, np.random.default_rng(seed)) for seed in range(trees)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed, top in enumerate(tops):
                group = np.empty(batch.num_rows, np.int32)
                for number, rows in enumerate(_parts(top, _points(batch, seed), np.arange(batch.num_rows))):
                    group[rows] = number
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(group), seed, np.int32)), pa.array(group), batch["id"], batch["vector"]],
                    ["tree", "part", "id", "vector"])

    def search(key: tuple, rows: pa.Table) -> pa.Table:
        seed = key[0].as_py()
        points, ids = _points(rows, seed), rows["id"].to_numpy()
        lower = _grow(points, leaf_rows, np.random.default_rng(seed))
        owners, counts, found, distances = [], [], [], []
        for leaf in _parts(lower, points, np.arange(len(ids))):
            near, apart = _nearest(points[leaf, :-1], k)
            owners.append(ids[leaf])
            counts.append(np.full(len(leaf), near.shape[1]))
            found.append(ids[leaf][near].ravel())
            distances.append(apart.ravel())
        entries = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(distances)), pa.array(np.concatenate(found))], ["distance", "id"])
        ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
        return pa.table({"id": np.concatenate(owners), "near": pa.ListArray.from_arrays(pa.array(ends), entries)})

    dealt = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).mapInArrow(
        deal, "tree int, part int, id long, vector array<double>")
    found = dealt.groupBy("tree", "part").applyInArrow(search, "id long, near array<struct<distance:double,id:long>>")
    entries = F.array_sort(F.array_distinct(F.flatten(F.collect_list("near"))))
    return found.groupBy("id").agg(F.slice(entries, 1, k).alias("near"))

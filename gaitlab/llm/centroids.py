"""Clustering vectors by their nearest centroid, with the columns dealt to different tasks.

Vectors are cut into shards of some columns each. A shard's tasks know only their columns
of the centroids and give exact partial distances. These are added up by vector, which
yields the nearest centroid, and each shard then averages its own columns. So no task needs
whole vectors or whole centroids. All numbers are integers, held exactly: the result does
not depend on how rows and columns are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitlab.llm.tables import read_table, written

STEPS = 256  # integers to a unit
LIMIT = 1 << 21  # beyond it squared distances would not stay exact
SHARD_COLUMNS = 16
CHUNK_ROWS = 4096


def on_grid(values: np.ndarray) -> np.ndarray:
    """floor(256 * value), within 2**21 on either side."""
    return np.clip(np.floor(values.astype(np.float64) * STEPS), -LIMIT, LIMIT)


def usable_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """vec_id and embedding of the vectors with that many components, all of them finite."""
    finite = F.forall("embedding", lambda value: value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), "embedding").where((F.size("embedding") == dimensions) & finite)


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order; those without an id come last."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(draw.asc_nulls_last(), "embedding").limit(count).collect()
    return on_grid(np.array([row.embedding for row in rows]))


def shard_columns(vectors: DataFrame, columns: int = SHARD_COLUMNS) -> DataFrame:
    """Vectors in chunks of rows and shards of columns: chunk, shard, ids and numbers.

    The first shard carries the ids. Pass the result written.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                grid = on_grid(part.column("embedding").flatten().to_numpy(zero_copy_only=False)).reshape(part.num_rows, -1)
                shards = [grid[:, low : low + columns].astype("<i4").tobytes() for low in range(0, grid.shape[1], columns)]
                ids = pa.array([part.column("vec_id").to_pylist(), *[None] * (len(shards) - 1)], pa.list_(pa.int64()))
                places = pa.array(np.full(len(shards), chunk)), pa.array(np.arange(len(shards), dtype=np.int32))
                yield pa.RecordBatch.from_arrays([*places, ids, pa.array(shards, pa.binary())], ["chunk", "shard", "ids", "numbers"])
                chunk += 1

    return vectors.mapInArrow(cut, "chunk long, shard int, ids array<long>, numbers binary").repartition("chunk", "shard")


def _partial_distances(shards: DataFrame, slices: list[np.ndarray]) -> DataFrame:
    """Squared distances of each chunk's rows to all centroids in the shard's columns alone."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, shard in enumerate(batch.column("shard").to_pylist()):
                own = slices[shard]
                rows = np.frombuffer(batch.column("numbers")[at].as_buffer(), "<i4").reshape(-1, own.shape[1]).astype(np.float64)
                parts = (rows**2).sum(axis=1)[:, None] - 2 * rows @ own.T + (own**2).sum(axis=1)
                small = parts.astype("<u4" if parts.max() < 2**32 else "<u8")
                columns = [batch.column("chunk").slice(at, 1), batch.column("ids").slice(at, 1), pa.array([small.itemsize]), pa.array([small.tobytes()])]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "ids", "width", "parts"])

    return shards.mapInArrow(measure, "chunk long, ids array<long>, width long, parts binary")


def _added(parts: pa.Table, centroids: int) -> np.ndarray:
    """Whole distances of a chunk's rows, from those of its shards."""
    numbers = zip(parts["parts"], parts["width"].to_pylist(), strict=True)
    return sum(np.frombuffer(one.as_buffer(), f"<u{width}").astype(np.int64) for one, width in numbers).reshape(-1, centroids)


def nearest_centroids(shards: DataFrame, slices: list[np.ndarray]) -> DataFrame:
    """vec_id, cluster and squared distance of every vector; the smaller of equally near clusters."""
    count = len(slices[0])

    def choose(parts: pa.Table) -> pa.Table:
        distances = _added(parts, count)
        ids = next(ids for ids in parts["ids"] if ids.is_valid).values
        return pa.table({"vec_id": ids, "cluster": distances.argmin(axis=1).astype(np.int32), "distance": distances.min(axis=1)})

    return _partial_distances(shards, slices).groupBy("chunk").applyInArrow(choose, "vec_id long, cluster int, distance long")


def moved_centroids(shards: DataFrame, slices: list[np.ndarray]) -> list[np.ndarray]:
    """The floor of each cluster's mean, shard by shard; empty clusters stay where they are."""
    count = len(slices[0])

    def choose(parts: pa.Table) -> pa.Table:
        """Each chunk's clusters, for each of its shards."""
        labels = _added(parts, count).argmin(axis=1).astype("<i4").tobytes()
        return pa.table({"chunk": parts["chunk"], "shard": np.arange(len(parts), dtype=np.int32), "labels": [labels] * len(parts)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows and column sums of each cluster over all chunks of a task."""
        sums = [np.zeros((count, own.shape[1] + 1), np.int64) for own in slices]
        for batch in batches:
            for shard, labels, numbers in zip(batch.column("shard").to_pylist(), batch.column("labels"), batch.column("numbers"), strict=True):
                rows = np.frombuffer(numbers.as_buffer(), "<i4").reshape(-1, slices[shard].shape[1])
                member = np.arange(count)[:, None] == np.frombuffer(labels.as_buffer(), "<i4")
                sums[shard] += (member.astype(np.float64) @ np.column_stack([np.ones(len(rows)), rows])).astype(np.int64)
        for shard, total in enumerate(sums):
            cluster, column = (grid.ravel() for grid in np.indices((count, total.shape[1] - 1), np.int32))
            found = {"shard": np.full(len(cluster), shard, np.int32), "cluster": cluster, "column": column}
            found |= {"rows": np.repeat(total[:, 0], total.shape[1] - 1), "total": total[:, 1:].ravel()}
            yield pa.RecordBatch.from_pydict(found).filter(pa.array(found["rows"] > 0))

    labels = _partial_distances(shards.withColumn("ids", F.lit(None).cast("array<long>")), slices).groupBy("chunk").applyInArrow(choose, "chunk long, shard int, labels binary")
    own = shards.join(labels, ["chunk", "shard"]).select("shard", "labels", "numbers")
    sums = own.mapInArrow(add, "shard int, cluster int, column int, rows long, total long").groupBy("shard", "cluster", "column").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
    moved = [own.copy() for own in slices]
    for row in sums.select("shard", "cluster", "column", F.expr("(total - pmod(total, rows)) div rows").alias("mean")).collect():  # a row for each number in the centroids
        moved[row.shard][row.cluster, row.column] = row.mean
    return moved


def cluster_vectors(vectors: DataFrame, count: int, dimensions: int, rounds: int = 5, seed: int = 2, columns: int = SHARD_COLUMNS) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors (vec_id, embedding) around count centroids in a number of rounds.

    Components become integers, floor(256 * value); values beyond 8192 count as 8192. Vectors
    of another length, or with a component that is null or not finite, are left out. Gives
    vec_id, cluster and squared distance of each vector, and the centroids. With fewer
    vectors than count there are as many centroids as vectors; without any there is no row.
    Repeated ids and rows count each.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, dimensions)
    centroids = first_centroids(usable, count, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.empty((0, dimensions))
    slices = [centroids[:, low : low + columns] for low in range(0, dimensions, columns)]
    shards = written(shard_columns(usable, columns))
    for _ in range(rounds):
        slices = moved_centroids(shards, slices)
    return nearest_centroids(shards, slices), np.concatenate(slices, axis=1)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, out of 40, and how tight the clusters are."""
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"), count=40, dimensions=64)
    found = written(found)
    sums = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(str(int(value)) for value in own).encode()).hexdigest() for own in centroids]
    rows = [(cluster, total, sum(sums.values()), digests[cluster]) for cluster, total in sums.items()]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

"""Global random shuffle of a corpus into shards, in two passes.

Pass one scatters the records by a seeded hash into buckets that fit into memory.
Pass two permutes each bucket (Fisher-Yates) and writes it. The buckets one after the
other are a uniform random order of the whole corpus, which is then cut into shards
whose row counts differ by at most one.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from gaitlab.llm.tables import parts_for, read_table, text_size

BUCKET_BYTES = 32 << 20
BROADCAST_BUCKETS = 1_000_000


def _fisher_yates(seed: int):
    def permute(key: tuple, bucket: pa.Table) -> pa.Table:
        bucket = bucket.combine_chunks()
        # a fixed start order makes a task that runs again give the same result
        ordered = bucket.take(pc.sort_indices(bucket, sort_keys=[("_tie", "ascending")]))
        order = np.random.default_rng([seed, key[0].as_py()]).permutation(len(ordered))  # Fisher-Yates
        shuffled = ordered.take(pa.array(order)).drop_columns(["_tie"])
        return shuffled.append_column("_place", pa.array(np.arange(len(order)), pa.int64()))

    return permute


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows and columns of docs with shard (0 to shards - 1) and slot (from 0, gapless).

    docs has a text column, which sizes the buckets. The rows are placed by a hash of
    all their columns and the seed, so the same table gives the same shards on any
    cluster; copies of a text differ in another column and so spread. Null values are ordinary values. An empty table gives an empty
    table. Columns named shard or slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    buckets = parts_for(docs, bucket_bytes)
    tie = F.xxhash64(F.lit(seed), *[F.col(f"`{name}`") for name in docs.columns])
    scattered = docs.withColumn("_tie", tie).withColumn("_bucket", F.pmod(F.xxhash64("_tie", F.lit(seed)), F.lit(buckets)))
    # one narrow row per bucket: where it begins in the global order
    sizes = scattered.groupBy("_bucket").count()
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_bucket",
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"),
        F.sum("count").over(Window.partitionBy()).alias("_total"),
    )
    if buckets <= BROADCAST_BUCKETS:  # else the texts are shuffled once more to meet the starts
        starts = F.broadcast(starts)
    schema = StructType([f for f in scattered.schema if f.name != "_tie"] + [StructField("_place", LongType())])
    permuted = scattered.groupBy("_bucket").applyInArrow(_fisher_yates(seed), schema)
    at = F.col("_start") + F.col("_place")
    # shard k takes the places from ceil(k * total / shards) on
    shard = F.expr(f"(_at * {shards}) div _total")
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return (
        permuted.join(starts, "_bucket")
        .withColumn("_at", at)
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("_at") - first)
        .drop("_bucket", "_place", "_start", "_total", "_at")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in the order of their slots."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards whose row counts differ by at most one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(docs, 40).select(
        "doc_id",
        text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

"""Keeping a live feed as clean recordings, each reading once however often it was sent.

The archive itself is the memory of what was kept: a batch is compared with the stored
readings of the days that it touches, so no streaming state grows with the feed. Every
batch writes folders of its own, which a replay after a failure replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaitlab.schema import READING_COLUMNS, SENSORS
from gaitlab.sources.feed import check_lines, check_times, strip_carriage_return
from gaitlab.streaming.sinks import run_batches

DAY_MS = 86_400_000
STORED = ["line_no", *READING_COLUMNS, "sensor"]
ARCHIVE_SCHEMA = (
    "line_no long, idx long, arrival_ms long, creation_ns long, x double, y double, z double, "
    "user_id string, model string, device string, gt string, sensor string, digest binary, day long, batch long")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The readings kept so far, in a form that the training jobs read."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select(*STORED)


def start_archive(spark: SparkSession, lines: DataFrame, out_path: str, quarantine_path: str,
                  checkpoint_path: str, available_now: bool = False) -> StreamingQuery:
    """Store each accelerometer and gyroscope line of a stream once, as the reading first sent.

    lines has ``line_no`` and ``value`` and comes in line_no order. Lines are copies if
    their texts agree, but for a carriage return at the end. Unreadable lines go to
    ``quarantine_path`` with their reason. Late lines are kept like others.
    """
    # an empty first batch, so that the archive can be read before anything is kept
    spark.createDataFrame([], ARCHIVE_SCHEMA).write.mode("append").parquet(out_path)

    def keep(batch: DataFrame, batch_id: int) -> None:
        checked = check_times(check_lines(batch, keep=("line_no",))).persist()
        try:
            rejected = checked.where("reason <> 'header'").select("line_no", "value", "reason")
            _replace(rejected.withColumn("batch", F.lit(batch_id)), quarantine_path, ["batch"])
            text = F.sha2(strip_carriage_return("value").cast("binary"), 256)
            used = checked.where(F.col("reason").isNull() & F.col("sensor").isin(*SENSORS)).select(
                *STORED, F.unhex(text).alias("digest"), F.expr(f"floor(arrival_ms / {DAY_MS})").alias("day"))
            # partial aggregation meets a line that was sent very often before the shuffle
            first = used.groupBy("day", "digest").agg(F.min_by(F.struct(*STORED), "line_no").alias("line"))
            days = used.select("day").distinct()
            stored = spark.read.schema(ARCHIVE_SCHEMA).parquet(out_path).where(F.col("batch") != batch_id)
            known = stored.join(days, "day", "left_semi").select("day", "digest")
            new = first.join(known, ["day", "digest"], "left_anti").select("line.*", "digest", "day")
            _replace(new.withColumn("batch", F.lit(batch_id)), out_path, ["day", "batch"])
        finally:
            checked.unpersist()

    return run_batches(lines, keep, checkpoint_path, available_now)


def _replace(rows: DataFrame, path: str, folders: list[str]) -> None:
    """Write rows into folders of their own, in place of what the same batch wrote before."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path))

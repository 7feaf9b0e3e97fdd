"""Continuous recordings of stored readings: runs of one phone without a long gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaitlab.functions.scalars import bucket_index, finite_axes
from gaitlab.schema import ACC, GYR

GAP_MS = 10_000
SESSION_COLUMNS = ["user_id", "device", "start_ms", "end_ms", "acc_count", "gyr_count"]


def session_aggregates() -> list[Column]:
    """First and last arrival time of some readings, and how many each sensor has."""
    count = lambda sensor: F.count(F.when(F.col("sensor") == sensor, 1))
    return [F.min("arrival_ms").alias("start_ms"), F.max("arrival_ms").alias("end_ms"),
            count(ACC).alias("acc_count"), count(GYR).alias("gyr_count")]


def recorded_sessions(tagged: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Each phone's longest runs of readings of both sensors with no gap over ``gap_ms``.

    Readings are summed up by stretches as long as the gap first. A stretch cannot hold a
    longer gap, so a phone with a large share of all readings comes down to a row for each.
    """
    phone = ["user_id", "device"]
    usable = tagged.where(finite_axes())
    stretches = usable.groupBy(*phone, bucket_index("arrival_ms", gap_ms).alias("_at")).agg(*session_aggregates())
    by_time = Window.partitionBy(*phone).orderBy("_at")
    begins = F.coalesce(F.col("start_ms") - F.lag("end_ms").over(by_time) > gap_ms, F.lit(True))
    numbered = stretches.withColumn("_begins", begins.cast("int")).withColumn("_session", F.sum("_begins").over(by_time))
    return numbered.groupBy(*phone, "_session").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"),
        F.sum("acc_count").alias("acc_count"), F.sum("gyr_count").alias("gyr_count")).select(*SESSION_COLUMNS)

"""Batch analyses of a recorded live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitlab.operators.sequence import running_max_before
from gaitlab.schema import SLIDE_MS, WINDOW_MS
from gaitlab.session import ensure_checkpoint_dir
from gaitlab.sources.tables import FEED_TABLE, read_table
from gaitlab.streaming.live import used_lines

DELAY_MS = 10_000


def late_lines(used: DataFrame, window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
               delay_ms: int = DELAY_MS) -> DataFrame:
    """Used lines that arrive (in line_no order) after both their sliding windows closed.

    ``M`` is the largest arrival time among earlier lines; a line at ``t`` is
    late when its last window, starting at ``floor(t / slide) * slide``, ends at
    or before the watermark ``M - delay``. ``lateness_ms`` is ``M - t``.
    """
    ensure_checkpoint_dir(used.sparkSession)
    # decoded once, read by both steps of the running maximum
    times = used.select("line_no", "sensor", "user_id", "device", "arrival_ms").checkpoint()
    with_m = running_max_before(times, "line_no", "arrival_ms", "_m")
    last_end = F.col("arrival_ms") - F.pmod("arrival_ms", F.lit(slide_ms)) + F.lit(window_ms)
    return with_m.where(F.col("_m").isNotNull() & (last_end <= F.col("_m") - F.lit(delay_ms))).select(
        "line_no", "sensor", "user_id", "device", "arrival_ms",
        (F.col("_m") - F.col("arrival_ms")).alias("lateness_ms"))


def stream_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines a 10 s watermark would find late for both of their sliding windows."""
    used = used_lines(read_table(spark, data_dir, FEED_TABLE).select("line_no", "received_at", "value"))
    return late_lines(used)

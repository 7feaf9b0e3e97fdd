"""Continuous recordings of live lines, the same as those of stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitlab.operators.sessions import GAP_MS, SESSION_COLUMNS, session_aggregates


def live_sessions(used: DataFrame, gap_ms: int = GAP_MS, delay: str = "240 seconds") -> DataFrame:
    """Each phone's runs of used lines with no gap over ``gap_ms``, once they are over.

    A run is over when the watermark, ``delay`` behind the newest line, has passed its last
    line by the gap. Lines that come later than that are left out.
    """
    run = F.session_window("event_time", f"{gap_ms} milliseconds")
    return used.withWatermark("event_time", delay).groupBy(run, "user_id", "device").agg(
        *session_aggregates()).select(*SESSION_COLUMNS)

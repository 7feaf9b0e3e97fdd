"""Steady live predictions: single wrong windows take the label of their neighbours.

Each prediction belongs to three windows of three slides' length: in one it is the middle,
in the others a neighbour. Such a window closes as soon as the watermark says that the last
of its predictions has come or never will. So the neighbours are found by one more windowed
aggregation, and Spark keeps, ends and restores its state like that of the features.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaitlab.operators.learning import load_model
from gaitlab.streaming import live as LV
from gaitlab.streaming import sinks as SK

PHONE = ["user_id", "device"]


def smoothed_predictions(predictions: DataFrame, keys: Sequence[str] = PHONE,
                         slide: str = LV.SLIDE) -> DataFrame:
    """Predicted and smoothed label of every live window, each once and for good.

    ``predictions`` are those of :func:`live.classify` over windows that kept their
    ``window`` column, with one row per window and key. A window whose neighbours, one
    ``slide`` earlier and later, both exist and agree takes their label; any other keeps
    its own.
    """
    slide_ms = int(pd.Timedelta(slide).total_seconds() * 1000)
    around = F.window(F.window_time("window"), f"{3 * slide_ms} milliseconds", f"{slide_ms} milliseconds")
    last = F.unix_millis(F.col("around.end"))
    label = lambda back: F.max(F.when(F.col("window_end_ms") == last - back * slide_ms, F.col("predicted_label")))
    found = predictions.withColumn("around", around).groupBy("around", *keys).agg(
        label(2).alias("before"), label(1).alias("predicted_label"), label(0).alias("after"))
    smoothed = F.when(F.col("before") == F.col("after"), F.col("before")).otherwise(F.col("predicted_label"))
    return found.where("predicted_label is not null").select(
        (last - slide_ms).alias("window_end_ms"), *keys, "predicted_label", smoothed.alias("smoothed_label"))


def start_smoother(spark: SparkSession, lines: DataFrame, model_path: str, out_path: str,
                   checkpoint_path: str, profile: str = "full", keys: Sequence[str] = PHONE,
                   available_now: bool = False, **win) -> StreamingQuery:
    """Write the steadied predictions of live lines to a table, every window once.

    A model of another feature profile or window length is an error. A restart with the
    same checkpoint goes on where the job stopped. Run :func:`classify.start_quarantine`
    beside it for the lines that it leaves out. ``win`` is that of :func:`classify.start_classifier`.
    """
    window_ms = int(pd.Timedelta(win.get("window", LV.WINDOW)).total_seconds() * 1000)
    model = load_model(spark, model_path, expect_profile=profile, window_ms=window_ms)
    used = LV.used_lines(lines, keep=())
    fused = LV.fused_windows(used, profile, keys, keep_window=True, **win)
    steady = smoothed_predictions(LV.classify(fused, model, profile, keys), keys, win.get("slide", LV.SLIDE))
    return SK.run_append(steady, out_path, checkpoint_path, available_now=available_now)

"""The live classification job: tagged lines in, activity predictions out.

Lines are decoded and routed, windowed (10 s every 5 s, event time, 10 s
watermark), turned into full-profile features per sensor, fused, and scored by
a saved model that is loaded once when the job starts. Each micro-batch of
final windows is cached once and fanned out to:

* a Parquet table of predictions, one folder per slide, replaced on replay;
* one text folder of ``[subject,label]`` lines per slide (optional);
* a TCP listener, one connection per non-empty partition (optional);
* the console, ten predictions per slide (optional).

One query, one checkpoint: a restart resumes after the last committed batch,
and a replayed batch rewrites the same slide folders, so output is never
duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaitlab.functions.moments import get_profile
from gaitlab.operators.learning import load_model
from gaitlab.schema import ACTIVITIES
from gaitlab.streaming import live as LV
from gaitlab.streaming import sinks as SK

def live_predictions(lines: DataFrame, model, profile: str = "full",
                     event_time: str = "arrival", keys: Sequence[str] = LV.LIVE_KEYS,
                     **win) -> DataFrame:
    """Streaming predictions of every final fused window with all features defined.

    ``event_time="received"`` windows lines by their ``received_at`` receipt
    time instead of ``arrival_ms``, so windows close as lines arrive. ``keys``
    says whose lines share a window: ``["user_id", "gt"]`` pools a person's phones.
    """
    used = LV.used_lines(lines, keep=(), event_time=event_time)
    fused = LV.fused_windows(used, profile, keys, **win)
    return LV.classify(fused, model, profile, keys)


def start_classifier(spark: SparkSession, lines: DataFrame, model_path: str, out_path: str,
                     checkpoint_path: str, profile: str = "full",
                     text_prefix: str | None = None, host: str | None = None,
                     port: int | None = None, console: bool = True,
                     available_now: bool = False, processing_time: str = "1 second",
                     connect=None, event_time: str = "arrival",
                     keys: Sequence[str] = LV.LIVE_KEYS, subject: Column | None = None,
                     **win) -> StreamingQuery:
    """Start the live classification query; see the module notes for its outputs.

    ``win`` may set ``window``, ``slide`` and the watermark ``delay`` (Spark
    interval strings); a prediction appears once its window's end is ``delay``
    behind the newest line. ``keys`` and ``subject`` say who is classified and how
    the text outputs name them. A model of another profile or window length is an error.
    """
    get_profile(profile)
    window_ms = int(pd.Timedelta(win.get("window", LV.WINDOW)).total_seconds() * 1000)
    model = load_model(spark, model_path, expect_profile=profile, window_ms=window_ms)
    predictions = live_predictions(lines, model, profile, event_time, keys, **win)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # a slide's predictions side by side: one file each in both outputs, however many tasks made them
        batch = batch.repartition("window_end_ms").persist()
        try:
            (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("window_end_ms").parquet(out_path))
            text = LV.prediction_lines(batch, subject)
            if text_prefix:
                SK.write_slide_texts(text, text_prefix)
            if host is not None and port is not None:
                SK.send_lines(text, host, port, connect)
            if console:
                SK.print_preview(text, batch_id)
        finally:
            batch.unpersist()

    return SK.run_batches(predictions, handle, checkpoint_path, available_now, processing_time,
                          query_name=None)


def start_quarantine(lines: DataFrame, out_path: str, checkpoint_path: str,
                     keep: Sequence[str] = ("received_at",), available_now: bool = False) -> StreamingQuery:
    """Write the lines that the live classifier cannot read, with the reason of each.

    A query of its own, with its own checkpoint, so that neither job can hold up the other.
    """
    return SK.run_append(LV.quarantined_lines(lines, keep), out_path, checkpoint_path,
                         available_now=available_now)


def read_predictions(spark: SparkSession, out_path: str,
                     keys: Sequence[str] = LV.LIVE_KEYS) -> DataFrame:
    """The predictions table written by the live classifier; empty before its first prediction."""
    names = ", ".join(f"{key} string" for key in keys)
    schema = f"window_start_ms long, {names}, predicted_label string, window_end_ms long"
    return spark.read.schema(schema).parquet(out_path).select(
        "window_start_ms", "window_end_ms", *keys, "predicted_label")


def live_accuracy(predictions: DataFrame) -> DataFrame:
    """Per slide (``window_end_ms``): windows scored, those with a known activity
    as their label, and how many of those the model got right.

    ``accuracy`` is correct / labelled, NULL for a slide without labelled windows.
    """
    labelled = F.col("gt").isin(*ACTIVITIES)
    return predictions.groupBy("window_end_ms").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count(F.when(labelled, 1)).alias("labelled"),
        F.count(F.when(labelled & (F.col("predicted_label") == F.col("gt")), 1)).alias("correct"),
    ).withColumn("accuracy", F.when(F.col("labelled") > 0, F.col("correct") / F.col("labelled")))

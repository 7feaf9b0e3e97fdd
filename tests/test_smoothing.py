"""Smoothed live predictions, restarts included. The predictions are made up for the tests."""

import os

from pyspark.sql import functions as F

from gaitlab.streaming import live as LV
from gaitlab.streaming import sinks as SK
from gaitlab.streaming.smoothing import smoothed_predictions
from tests.test_streaming import _line, _stream, _write_batch

SCHEMA = "end_s long, device string, label string"


def _predictions(spark, folder):
    """One prediction for each row, in the window that ends at its time."""
    rows = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(folder)
    timed = rows.withColumn("at", F.timestamp_seconds(F.col("end_s") - 3)).withWatermark("at", "10 seconds")
    windows = timed.groupBy(F.window("at", "10 seconds", "5 seconds"), "device").agg(F.max(F.when(F.unix_seconds("window.end") == F.col("end_s"), F.col("label"))).alias("predicted_label"))
    return windows.where("predicted_label is not null").select(
        "window", F.unix_millis("window.end").alias("window_end_ms"), F.lit("a").alias("user_id"), "device", "predicted_label")


def test_single_wrong_windows_take_their_neighbours_label(spark, scratch):
    feed, out, ck = (os.path.join(scratch, name) for name in ("feed", "out", "ck"))
    labels = {100: "walk", 105: "sit", 110: "walk", 115: "bike", 120: "bike", 130: "sit", 135: "walk", 140: "sit"}
    other = {100: "sit", 110: "sit"}
    seen = []
    for batch, span in enumerate([(0, 107), (107, 122), (122, 141), (600, 700)]):
        rows = [(end, "m_1", label) for end, label in (labels | {600: "sit"}).items() if span[0] <= end < span[1]]
        rows += [(end, "m_2", label) for end, label in other.items() if span[0] <= end < span[1]]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{feed}/b{batch}")
        SK.run_append(smoothed_predictions(_predictions(spark, feed)), out, ck).awaitTermination()
        seen.append(spark.read.parquet(out).count())
    rows = spark.read.parquet(out).collect()
    assert seen == sorted(seen) and seen[1] > 0
    found = {(r.device, r.window_end_ms // 1000): (r.predicted_label, r.smoothed_label) for r in rows}
    assert len(found) == len(rows) == len(labels) + len(other)
    changed = {("m_1", 105): "walk", ("m_1", 110): "walk", ("m_1", 135): "sit"}
    want = {("m_1", end): (label, changed.get(("m_1", end), label)) for end, label in labels.items()}
    assert found == want | {("m_2", end): (label, label) for end, label in other.items()}


def test_one_wrong_clock_closes_nobodys_windows(spark, scratch):
    feed, out, ck = (os.path.join(scratch, name) for name in ("feed", "out", "ck"))
    os.makedirs(feed)
    for at, seconds in enumerate([[101, 7_258_118_400], [103, 104], [140]]):
        lines = [(f"{i}", _line(i, second * 1000)) for i, second in enumerate(seconds)]
        rows = spark.createDataFrame(lines, "n string, value string").select(
            F.lit(None).cast("long").alias("line_no"), F.timestamp_seconds(F.lit(150)).alias("received_at"), "value")
        rows.coalesce(1).write.parquet(f"{feed}/b{at}")
        SK.run_append(LV.window_counts(LV.used_lines(_stream(spark, feed))), out, ck).awaitTermination()
    counts = {r.window_start_ms // 1000: r.n for r in spark.read.parquet(out).collect()}
    assert counts == {95: 3, 100: 3}
    reasons = [r.reason for r in LV.quarantined_lines(spark.read.option("recursiveFileLookup", "true").parquet(feed)).collect()]
    assert reasons == ["ahead_of_receipt"]

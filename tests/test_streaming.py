"""Live windows: watermark behaviour, stream-equals-batch, restarts and sinks.

The feed lines written here are made up for the tests.
"""

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaitlab.functions.moments import feature_names, moment_aggregates
from gaitlab.plans import training as TR
from gaitlab.streaming import classify as CL
from gaitlab.streaming import live as LV
from gaitlab.streaming import sinks as SK
from tests.helpers import close

FEED_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def _line(i, t_ms, sensor="ACC", gt="walk", x=1.0):
    return f"{i},{t_ms},0,{x},2.0,3.0,a,m,d_1,{gt},{sensor}"


def _write_batch(spark, folder, name, lines, start=0):
    rows = [(start + i, None, v) for i, v in enumerate(lines)]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder):
    return (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_watermark_closes_windows_in_append_mode(spark, scratch):
    """Each batch is processed fully (a restart from the checkpoint) before the next."""
    feed, out, ck = (os.path.join(scratch, n) for n in ("feed", "out", "ck"))
    os.makedirs(feed)
    batches = [[101, 106], [116], [102], [140], [103]]
    expected = [set(), {(95, 1)}, set(), {(100, 3), (105, 1), (110, 1), (115, 1)}, set()]
    seen = set()
    line_no = 0
    for k, (secs, want) in enumerate(zip(batches, expected)):
        _write_batch(spark, feed, f"b{k}", [_line(i, s * 1000) for i, s in enumerate(secs)], line_no)
        line_no += len(secs)
        counts = LV.window_counts(LV.used_lines(_stream(spark, feed)))
        SK.run_append(counts, out, ck).awaitTermination()
        rows = {(r["window_start_ms"] // 1000, r["n"]) for r in spark.read.parquet(out).collect()}
        assert rows - seen == want, k
        seen = rows
    keys = spark.read.parquet(out).groupBy("window_start_ms", "sensor", "user_id", "device", "gt").count()
    assert keys.where("count > 1").count() == 0


def test_stream_equals_batch_on_final_windows(spark, sf001, scratch):
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    lines = spark.read.parquet(f"{sf001}/sensor_feed.parquet").select("line_no", "received_at", "value")
    lines.coalesce(1).write.parquet(feed)
    stream = LV.window_features(LV.used_lines(_stream(spark, feed)), "full")
    SK.run_append(stream, out, os.path.join(scratch, "ck")).awaitTermination()
    got = {(r["window_start_ms"], r["sensor"], r["device"], r["gt"]): r for r in spark.read.parquet(out).collect()}

    used = LV.used_lines(lines)
    last = used.agg(F.max("arrival_ms")).first()[0]
    starts = F.array(F.col("arrival_ms") - F.pmod("arrival_ms", F.lit(5000)),
                     F.col("arrival_ms") - F.pmod("arrival_ms", F.lit(5000)) - 5000)
    batch = (used.withColumn("window_start_ms", F.explode(starts))
             .where(F.col("window_start_ms") + 10000 <= last - 10000)
             .groupBy("window_start_ms", "sensor", "user_id", "device", "gt")
             .agg(*moment_aggregates("full")))
    want = {(r["window_start_ms"], r["sensor"], r["device"], r["gt"]): r for r in batch.collect()}
    assert got.keys() == want.keys() and len(got) > 0
    for k, r in want.items():
        for c in ["n", *feature_names("full")]:
            assert close(got[k][c], r[c], rel=1e-9, abs_=1e-9), (k, c)


def test_fused_live_windows_and_one_sensor_windows(spark, scratch):
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    lines = [_line(i, 1_000_000 + i * 200, "ACC", x=float(i % 5)) for i in range(60)]
    lines += [_line(100 + i, 1_000_050 + i * 200, "GYR", x=float(i % 3)) for i in range(30)]
    lines += [_line(200, 1_050_000, "ACC"), _line(201, 1_050_000, "MAG")]
    _write_batch(spark, feed, "b0", lines)
    fused = LV.fused_windows(LV.used_lines(_stream(spark, feed)))
    SK.run_append(fused, out, os.path.join(scratch, "ck")).awaitTermination()
    rows = spark.read.parquet(out)
    both = LV.both_sensors(rows).collect()
    single = LV.one_sensor(rows).collect()
    assert {r["window_start_ms"] for r in both} == {995_000, 1_000_000, 1_005_000}
    assert all(r["sensor"] == "ACC" for r in single)
    assert {r["window_start_ms"] for r in single} == {1_010_000}
    assert LV.one_sensor(rows).where("n = 0").count() == 0


def test_processing_time_windows(spark, scratch):
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    rows = [(i, None, _line(i, 5)) for i in range(3)]
    import datetime as dt

    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, base + dt.timedelta(seconds=s), _line(i, 5)) for i, s in enumerate([1, 2, 7, 30])]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(feed)
    counts = LV.window_counts(LV.used_lines(_stream(spark, feed), event_time="received"))
    SK.run_append(counts, out, os.path.join(scratch, "ck")).awaitTermination()
    got = sorted((r["window_start_ms"] - int(base.timestamp() * 1000), r["n"])
                 for r in spark.read.parquet(out).collect())
    assert got == [(-5000, 2), (0, 3), (5000, 1)]


def test_socket_sink_sends_every_line(spark, scratch):
    target = os.path.join(scratch, "received.txt")

    class FileConnection:
        """Stands in for a TCP connection: appends what it is sent to a file."""

        def __init__(self, path):
            self.fh = open(path, "a")

        def sendall(self, data):
            self.fh.write(data.decode("utf-8"))

        def close(self):
            self.fh.close()

    def connect(address):
        assert address == ("collector", 8888)
        return FileConnection(target)

    df = spark.createDataFrame([(f"[u{i} with d does walk,walk]",) for i in range(25)], "line string")
    SK.send_lines(df.repartition(4), "collector", 8888, connect)
    sent = open(target).read().splitlines()
    assert sorted(sent) == sorted(r["line"] for r in df.collect())


def test_slide_folders_are_rewritten_not_duplicated(spark, scratch):
    prefix = os.path.join(scratch, "lines")
    df = spark.createDataFrame([(5000, "[a with d does walk,walk]"), (10000, "[b with d does sit,sit]")],
                               "window_end_ms long, line string")
    SK.write_slide_texts(df, prefix)
    SK.write_slide_texts(df, prefix)
    slides = sorted(os.path.basename(p) for p in glob.glob(f"{prefix}/window_end_ms=*"))
    assert slides == ["window_end_ms=10000", "window_end_ms=5000"]
    text = [line for p in glob.glob(f"{prefix}/*/part-*") for line in open(p).read().splitlines()]
    assert sorted(text) == ["[a with d does walk,walk]", "[b with d does sit,sit]"]


def test_classifier_rejects_a_model_of_another_profile(spark, sf001, scratch):
    from gaitlab.operators import learning as L

    run = TR.holdout_for(spark, sf001, "basic", "mlp")
    path = os.path.join(scratch, "model")
    L.save_model(spark, run.model, path)
    with pytest.raises(ValueError, match="feature profile"):
        CL.start_classifier(spark, _stream(spark, scratch), path, os.path.join(scratch, "o"),
                            os.path.join(scratch, "c"), profile="full")


def test_classifier_stream_scores_final_windows(spark, sf001, scratch):
    from gaitlab.operators import learning as L
    from gaitlab.schema import ACTIVITIES

    run = TR.holdout_for(spark, sf001, "full", "mlp")
    model = os.path.join(scratch, "model")
    L.save_model(spark, run.model, model)
    feed = os.path.join(scratch, "feed")
    spark.read.parquet(f"{sf001}/sensor_feed.parquet").coalesce(1).write.parquet(feed)
    out, texts = os.path.join(scratch, "pred"), os.path.join(scratch, "texts")
    CL.start_classifier(spark, _stream(spark, feed), model, out, os.path.join(scratch, "ck"),
                        text_prefix=texts, console=False, available_now=True).awaitTermination()
    pred = CL.read_predictions(spark, out).collect()
    assert pred and all(r["predicted_label"] in ACTIVITIES for r in pred)
    assert all(r["window_end_ms"] - r["window_start_ms"] == 10000 for r in pred)
    written = [line for p in glob.glob(f"{texts}/*/part-*") for line in open(p).read().splitlines()]
    assert len(written) == len(pred)


def test_socket_source_is_lazy(spark):
    from gaitlab.sources.live import socket_lines

    lines = socket_lines(spark, "localhost", 9)  # nothing listens; no connection is made here
    assert lines.isStreaming
    assert lines.columns == ["value", "received_at"]
    assert LV.used_lines(lines, keep=()).isStreaming


def test_merged_feed_streams_into_live_windows(spark, scratch):
    from gaitlab.operators import readings as R
    from gaitlab.sources import csv as C
    from gaitlab.sources.live import text_lines
    from tests.helpers import readings

    acc = readings(spark, [(1_000_000 + i * 100, float(i), 1.0, 2.0, "a", "s3_1", "walk") for i in range(300)])
    gyr = readings(spark, [(1_000_030 + i * 100, 0.5, float(i % 4), 1.0, "a", "s3_1", "walk") for i in range(300)])
    names = spark.createDataFrame([("a", "Ana")], "user_id string, display_name string")
    acc, gyr = (t.withColumn("creation_ns", F.col("arrival_ms") * 1_000_000) for t in (acc, gyr))
    named = R.alias_users(R.union_sensors(acc, gyr), names)
    ordered = R.number_rows(named, R.ARRIVAL_ORDER).sortWithinPartitions("position")
    feed = os.path.join(scratch, "feed")
    C.write_sensor_csv(ordered.drop("user_id").withColumnRenamed("display_name", "user_id"), feed,
                       with_sensor=True)
    out = os.path.join(scratch, "out")
    counts = LV.window_counts(LV.used_lines(text_lines(spark, feed), keep=()))
    SK.run_append(counts, out, os.path.join(scratch, "ck")).awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert rows and {r["user_id"] for r in rows} == {"Ana"}
    assert {r["sensor"] for r in rows} == {"ACC", "GYR"}
    # 30 s of lines at 10 Hz: the window [1000 s, 1010 s) is final and full.
    full = [r["n"] for r in rows if r["window_start_ms"] == 1_000_000]
    assert sorted(full) == [100, 100]


def test_classifier_restart_gives_the_same_output(spark, sf001, scratch):
    from gaitlab.operators import learning as L

    run = TR.holdout_for(spark, sf001, "full", "mlp")
    model = os.path.join(scratch, "model")
    L.save_model(spark, run.model, model)
    lines = spark.read.parquet(f"{sf001}/sensor_feed.parquet").select("line_no", "received_at", "value")
    cut = lines.agg(F.expr("percentile(line_no, 0.5)")).first()[0]
    halves = [lines.where(F.col("line_no") <= cut), lines.where(F.col("line_no") > cut)]

    def run_stream(feed, name):
        out, texts = os.path.join(scratch, f"{name}-pred"), os.path.join(scratch, f"{name}-texts")
        CL.start_classifier(spark, _stream(spark, feed), model, out, os.path.join(scratch, f"{name}-ck"),
                            text_prefix=texts, console=False, available_now=True).awaitTermination()
        return out, texts

    whole = os.path.join(scratch, "whole")
    for k, half in enumerate(halves):
        half.coalesce(1).write.parquet(os.path.join(whole, f"part{k}"))
    once, once_texts = run_stream(whole, "once")

    split = os.path.join(scratch, "split")
    halves[0].coalesce(1).write.parquet(os.path.join(split, "part0"))
    run_stream(split, "twice")  # stops when the first half is consumed
    halves[1].coalesce(1).write.parquet(os.path.join(split, "part1"))
    twice, twice_texts = run_stream(split, "twice")  # restarts from the checkpoint

    def rows(path):
        return sorted(tuple(r) for r in CL.read_predictions(spark, path).collect())

    def texts(prefix):
        return sorted(line for p in glob.glob(f"{prefix}/*/part-*") for line in open(p).read().splitlines())

    assert rows(once) and rows(once) == rows(twice)
    assert texts(once_texts) == texts(twice_texts)


def test_classifier_by_receipt_time(spark, sf001, scratch):
    from gaitlab.operators import learning as L
    from gaitlab.schema import ACTIVITIES

    run = TR.holdout_for(spark, sf001, "full", "mlp")
    model = os.path.join(scratch, "model")
    L.save_model(spark, run.model, model)
    feed = os.path.join(scratch, "feed")
    spark.read.parquet(f"{sf001}/sensor_feed.parquet").coalesce(1).write.parquet(feed)
    out = os.path.join(scratch, "pred")
    CL.start_classifier(spark, _stream(spark, feed), model, out, os.path.join(scratch, "ck"),
                        console=False, available_now=True, event_time="received",
                        delay="5 seconds").awaitTermination()
    pred = CL.read_predictions(spark, out).collect()
    assert pred and all(r["predicted_label"] in ACTIVITIES for r in pred)


def test_live_accuracy_and_preview_rows(spark):
    # Made-up predictions of two slides.
    rows = [(10_000, "a", "d_1", "walk", "walk"), (10_000, "b", "d_2", "sit", "walk"),
            (10_000, "c", "d_3", "null", "bike"), (15_000, "a", "d_1", "null", "walk")]
    pred = spark.createDataFrame(rows, "window_end_ms long, user_id string, device string, "
                                       "gt string, predicted_label string")
    got = {r["window_end_ms"]: (r["scored"], r["labelled"], r["correct"], r["accuracy"])
           for r in CL.live_accuracy(pred).collect()}
    assert got == {10_000: (3, 2, 1, 0.5), 15_000: (1, 0, 0, None)}
    lines = LV.prediction_lines(pred)
    first = SK.preview_rows(lines, rows=2).orderBy("window_end_ms", "subject").collect()
    assert [(r["window_end_ms"], r["subject"]) for r in first] == [
        (10_000, "a with d_1 does walk"), (10_000, "b with d_2 does sit"), (15_000, "a with d_1 does null")]
    assert first[0]["line"] == "[a with d_1 does walk,walk]"


def test_each_slide_is_one_file_in_both_outputs(spark, scratch, monkeypatch):
    handlers = []
    monkeypatch.setattr(CL, "load_model", lambda *args, **options: None)
    monkeypatch.setattr(CL, "live_predictions", lambda lines, *args, **options: lines)
    monkeypatch.setattr(SK, "run_batches", lambda stream, handler, *args, **options: handlers.append(handler))
    out, texts = os.path.join(scratch, "out"), os.path.join(scratch, "texts")
    CL.start_classifier(spark, None, "", out, "", text_prefix=texts, console=False)
    slide = (F.col("id") % 5 * 5000).alias("window_end_ms")
    user = F.concat(F.lit("u"), F.col("id")).alias("user_id")
    batch = spark.range(0, 400, 1, 8).select(
        (slide - 10_000).alias("window_start_ms"), slide, user, F.lit("d_1").alias("device"),
        F.lit("walk").alias("gt"), F.lit("sit").alias("predicted_label"))
    handlers[0](batch, 0)
    assert CL.read_predictions(spark, out).exceptAll(batch.select(
        "window_start_ms", "window_end_ms", *LV.LIVE_KEYS, "predicted_label")).isEmpty()
    assert CL.read_predictions(spark, out).count() == spark.read.text(texts).count() == 400
    for folder in (out, texts):
        assert len(glob.glob(f"{folder}/window_end_ms=*/part-*")) == 5

"""Jobs around choosing and using models, phone clocks, exact text files and the feed archive."""

import random
from statistics import median

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from gaitlab.operators import learning as L
from gaitlab.operators import windows as W
from gaitlab.plans import evaluation as EV
from gaitlab.plans import training as TR
from gaitlab.schema import ACTIVITIES, READING_SCHEMA, WINDOW_KEYS
from gaitlab.sources import csv as C
from gaitlab.sources.live import order_file_times, parquet_lines
from gaitlab.sources.tables import read_sensor_tables
from gaitlab.streaming.archive import read_archive, start_archive

# Made-up names that text formats tend to change.
NAMES = [" a ", 'say "b"', '"', "c,d", "back\\slash", "\\", "two\nlines", "ends\\\"", "ú,ø\n", "'", "#x", "e\r\nf"]


def test_text_comes_back_from_files(spark, scratch):
    rows = [(i, 1773312345678 + i, 1773312345000111222 + i, 0.1 + i, None, -1e-7, name, name, name, gt)
            for i, name in enumerate(NAMES) for gt in ("null", None, "walk")]
    readings = spark.createDataFrame(rows, READING_SCHEMA)
    expected = sorted(map(tuple, rows), key=str)
    C.write_sensor_csv(readings, f"{scratch}/csv")
    assert sorted(map(tuple, C.read_sensor_csv(spark, f"{scratch}/csv", line_breaks=True).collect()), key=str) == expected
    C.write_sensor_lines(readings, f"{scratch}/lines")
    assert sorted(map(tuple, C.read_sensor_lines(spark, f"{scratch}/lines", line_breaks=True).collect()), key=str) == expected


def test_lines_with_missing_or_more_fields(spark, scratch):
    good = "1,2,3,0.5,0.5,0.5,u,m,d,walk"
    spark.createDataFrame([(good,), (good + ",more",), ("1,2,3",)], "value string").coalesce(1).write.text(f"{scratch}/t")
    assert C.read_sensor_lines(spark, f"{scratch}/t", on_malformed="drop").count() == 1
    with pytest.raises(Exception, match="malformed line"):
        C.read_sensor_lines(spark, f"{scratch}/t").count()


def test_users_are_on_one_side(spark):
    users = spark.createDataFrame([(f"u{i % 10}",) for i in range(50)], "user_id string")
    split = {r.user_id: r.split for r in EV.split_users(users).collect()}
    assert len(split) == 10 and list(split.values()).count("test") == 3
    with pytest.raises(ValueError, match="two users"):
        EV.split_users(users.where("user_id = 'u1'"))


def test_both_profiles_from_one_pass(spark, sf001):
    acc, gyr = read_sensor_tables(spark, sf001)
    both = {tuple(r[k] for k in WINDOW_KEYS): r for r in EV._both_profiles(acc, gyr).collect()}
    plain = {tuple(r[k] for k in WINDOW_KEYS): r.features
             for r in W.assemble_features(W.fused_windows(acc, gyr, "basic"), "basic").collect()}
    assert both and set(both) <= set(plain)
    for key, row in both.items():
        assert row.basic == pytest.approx(plain[key], rel=1e-9, abs=1e-12)


def test_episodes_break_at_gaps_and_changes(spark):
    seen = [(0, "walk"), (10, "walk"), (20, "sit"), (30, "sit"), (50, "sit"), (60, "walk")]
    rows = [(1000 * at, "u", device, label) for at, label in seen for device in ("p", "q") if device == "p" or at < 20]
    found = EV.episodes(spark.createDataFrame(rows, "window_start_ms long, user_id string, device string, predicted_label string"))
    assert sorted(map(tuple, found.collect())) == [
        ("u", "p", 0, 20000, "walk", 2), ("u", "p", 20000, 40000, "sit", 2), ("u", "p", 50000, 60000, "sit", 1),
        ("u", "p", 60000, 70000, "walk", 1), ("u", "q", 0, 20000, "walk", 2)]


def test_own_classifier_and_window_length(spark, sf001, scratch):
    acc, gyr = read_sensor_tables(spark, sf001)
    found = EV.train_on_statistics(spark, acc, gyr, {"top": F.max("x")}, LogisticRegression(), ACTIVITIES, f"{scratch}/m")
    assert found.where("predicted_label is null").isEmpty()
    assert L.load_model(spark, f"{scratch}/m").features == ["acc_top", "gyr_top"]
    with pytest.raises(ValueError, match="windows of 10000 ms"):
        L.load_model(spark, f"{scratch}/m", window_ms=20_000)
    with pytest.raises(ValueError, match="profile"):
        TR.score_windows(spark, acc, gyr, f"{scratch}/m")


def test_archive_keeps_the_first_of_each_line(spark, scratch):
    # made-up lines, two of them unreadable
    line = "{0},177331234567{0},1773312345000111222,0.5,1.50,9.75,a,m,d_1,null,ACC".format
    values = [line(1), line(2) + "\r", "junk", line(1) + "\r", "Index,x", line(1).replace("1.50", "1.5"),
              line(3).replace("1773312345673", "1773312345673000111"), line(2), line(1).replace("ACC", "MAG")]
    rows = [(i, None, value) for i, value in enumerate(values)]
    table = spark.createDataFrame(rows, "line_no long, received_at timestamp, value string")
    table.repartitionByRange(4, "line_no").write.parquet(f"{scratch}/feed")
    order_file_times(spark, f"{scratch}/feed")
    for _ in range(2):  # a restart adds nothing
        lines = parquet_lines(spark, f"{scratch}/feed", 1).select("line_no", "value")
        start_archive(spark, lines, f"{scratch}/kept", f"{scratch}/bad", f"{scratch}/state", available_now=True).awaitTermination()
        assert sorted(r.line_no for r in read_archive(spark, f"{scratch}/kept").collect()) == [0, 1, 5]
        assert {(r.line_no, r.reason) for r in spark.read.parquet(f"{scratch}/bad").collect()} == {(2, "field_count"), (6, "time_range")}

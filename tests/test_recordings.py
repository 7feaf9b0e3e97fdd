"""Tagging, aliasing, global ordering and CSV round trips of readings (made-up rows)."""

import glob
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gaitlab.operators import readings as R
from gaitlab.sources import csv as C
from gaitlab.schema import READING_COLUMNS
from tests.helpers import readings


def _acc(spark):
    return readings(spark, [
        (20_000, 1.0, 2.0, 3.0, "a", "pika_1", "walk"),
        (10_000, 1.5, None, 3.0, "b", "s3_1", None),
        (10_000, 1.5, 2.5, 3.0, "b", "s3_1", ""),
        (30_000, 0.1, 0.2, 0.3, "a", "pika_1", "null"),
    ])


def test_union_tags_and_keeps_all_rows(spark):
    acc = _acc(spark)
    tagged = R.union_sensors(acc, acc)
    assert tagged.count() == 8
    assert tagged.groupBy("sensor").count().orderBy("sensor").collect()[0]["count"] == 4
    assert R.drop_unlabelled(tagged).count() == 2
    assert R.invalid_readings(tagged).count() == 2


def test_alias_users_fails_on_unknown_code(spark):
    acc = _acc(spark)
    names = spark.createDataFrame([("a", "Ána "), ("b", "ÁNA ")], "user_id string, display_name string")
    got = R.alias_users(acc, names).select("user_id", "display_name").distinct().collect()
    assert sorted((r[0], r[1]) for r in got) == [("a", "Ána "), ("b", "ÁNA ")]
    partial = spark.createDataFrame([("a", "Ana")], "user_id string, display_name string")
    with pytest.raises(PySparkException, match="unknown user code: b"):
        R.alias_users(acc, partial).collect()
    with pytest.raises(PySparkException, match="unknown user code: b"):
        R.alias_users(acc, partial).count()


def test_number_rows_follows_the_global_order(spark):
    rows = [(int(t), float(t % 5), 0.0, 0.0, "u", "d_1", "walk") for t in range(1000, 0, -3)]
    df = readings(spark, rows).repartition(5)
    tagged = R.tag_sensor(df, "ACC")
    numbered = R.number_rows(tagged, R.ARRIVAL_ORDER).orderBy("position").collect()
    assert [r["position"] for r in numbered] == list(range(1, len(rows) + 1))
    times = [r["arrival_ms"] for r in numbered]
    assert times == sorted(times)


def test_csv_round_trip_is_exact(spark, scratch):
    acc = _acc(spark)
    path = os.path.join(scratch, "acc")
    C.write_sensor_csv(acc, path)
    header = open(sorted(glob.glob(f"{path}/part-*.csv"))[0]).readline().strip()
    assert header == "Index,Arrival_Time,Creation_Time,x,y,z,User,Model,Device,gt"
    back = C.read_sensor_csv(spark, path)
    want = acc.withColumn("gt", F.when(F.col("gt") != "", F.col("gt")))
    assert sorted(back.collect()) == sorted(want.select(*READING_COLUMNS).collect())


def test_csv_header_is_checked(spark, scratch):
    path = os.path.join(scratch, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "f.csv"), "w") as fh:
        fh.write("Index,Arrival,Creation_Time,x,y,z,User,Model,Device,gt\n1,2,3,4,5,6,a,m,d,walk\n")
    with pytest.raises(Exception):
        C.read_sensor_csv(spark, path).collect()


def test_read_sensor_lines_by_position(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    with open(path, "w") as fh:
        fh.write("Index,Arrival_Time,Creation_Time,x,y,z,User,Model,Device,gt\n")
        fh.write("0,1773312345678,1773312345000111222,-3.2,0.4,9.3,a,pika,pika_1,stand\n")
        fh.write("Index,Arrival_Time,Creation_Time,x,y,z,User,Model,Device,gt\n")
        fh.write("1,1773312345690,1773312345012111222,abc,0.4,9.3,a,pika,pika_1,stand\n")
    assert C.read_sensor_lines(spark, path, on_malformed="drop").count() == 1
    with pytest.raises(Exception, match="malformed line"):
        C.read_sensor_lines(spark, path).collect()
    with pytest.raises(Exception, match="malformed line"):
        C.read_sensor_lines(spark, path).count()
    with pytest.raises(ValueError):
        C.read_sensor_lines(spark, path, on_malformed="skip")


def test_time_bucket_edges(spark):
    from gaitlab.functions.scalars import bucket_index, bucket_start

    df = spark.createDataFrame([(9999,), (10000,), (-1,), (0,)], "t long")
    got = [(r[0], r[1]) for r in df.select(bucket_index("t"), bucket_start("t")).collect()]
    assert got == [(0, 0), (1, 10000), (-1, -10000), (0, 0)]


def test_number_rows_spreads_a_group_of_copies(spark):
    # Made-up rows: one reading copied 3000 times among 1000 distinct readings.
    rows = [(500_000, 1.0, 1.0, 1.0, "u", "d_1", "walk")] * 3000
    rows += [(int(t), 0.0, 0.0, 0.0, "u", "d_1", "walk") for t in range(1000)]
    df = R.tag_sensor(readings(spark, rows), "ACC").repartition(8)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # keep the sort's 8 range partitions visible at this size
    try:
        numbered = R.number_rows(df, R.ARRIVAL_ORDER)
        per_part = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set(key, before)
    assert max(r["count"] for r in per_part) < 3000
    got = numbered.orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, 4001))
    assert [r["arrival_ms"] for r in got] == sorted(r["arrival_ms"] for r in got)


def test_device_rates_break_model_ties_by_name(spark, scratch):
    from gaitlab.plans import features as P
    from gaitlab.schema import READING_SCHEMA

    # Made-up rows: one phone reported under two model names equally often.
    rows = [(i, 1_000 + i * 100, None, 1.0, 1.0, 1.0, "u", m, "p_1", "walk")
            for i, m in enumerate(["zeta", "alpha", "zeta", "alpha", "beta"])]
    rows += [(9, 25_000, None, 1.0, 1.0, 1.0, "u", "beta", "p_1", "null")]
    for table in ("acc_readings", "gyr_readings"):
        spark.createDataFrame(rows, READING_SCHEMA).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    got = {r["sensor"]: r for r in P.device_sample_rates(spark, scratch).collect()}
    assert got["ACC"]["model"] == "alpha" and got["GYR"]["model"] == "alpha"
    assert (got["ACC"]["readings"], got["ACC"]["buckets"]) == (6, 2)
    assert got["ACC"]["rate_hz"] == pytest.approx(6 / 20)


def test_csv_reader_fails_or_drops_malformed_rows(spark, scratch):
    path = os.path.join(scratch, "rec")
    os.makedirs(path)
    with open(os.path.join(path, "f.csv"), "w") as fh:
        # Made-up recording with one deliberately corrupted axis value.
        fh.write("Index,Arrival_Time,Creation_Time,x,y,z,User,Model,Device,gt\n")
        fh.write("0,1773312345678,1773312345000111222,-3.2,0.4,9.3,a,pika,pika_1,stand\n")
        fh.write("1,1773312345690,1773312345012111222,abc,0.4,9.3,a,pika,pika_1,stand\n")
    assert C.read_sensor_csv(spark, path, on_malformed="drop").count() == 1
    with pytest.raises(Exception):
        C.read_sensor_csv(spark, path).collect()
    with pytest.raises(ValueError):
        C.read_sensor_csv(spark, path, on_malformed="skip")
    assert C.read_sensor_csv(spark, path, on_malformed="drop").select("user_id").count() == 1
    with pytest.raises(Exception):
        C.read_sensor_csv(spark, path).count()


def test_cluster_sessions_need_a_named_checkpoint_folder():
    from types import SimpleNamespace

    from gaitlab.session import checkpoint_root

    context = SimpleNamespace(master="yarn", getConf=dict, getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get={}.__getitem__))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)

"""Label vocabulary, scaling, splits, training, persistence and profile checks."""

import hashlib
import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from gaitlab.operators import learning as L
from gaitlab.plans import training as TR
from gaitlab.schema import WINDOW_KEYS


def test_vocabulary_orders_by_count_then_name(spark):
    df = spark.createDataFrame([("walk",), ("walk",), ("sit",), ("bike",)], "string_label string")
    assert L.fit_vocabulary(df) == ["walk", "bike", "sit"]


def test_vocabulary_is_reused_once_saved(spark, scratch):
    df = spark.createDataFrame([("sit",), ("walk",), ("walk",)], "string_label string")
    path = os.path.join(scratch, "labels")
    labels, fresh = L.load_or_fit_vocabulary(spark, path, df)
    assert (labels, fresh) == (["walk", "sit"], True)
    other = spark.createDataFrame([("sit",), ("sit",), ("walk",)], "string_label string")
    assert L.load_or_fit_vocabulary(spark, path, other) == (["walk", "sit"], False)


def test_unknown_label_is_an_error(spark):
    df = spark.createDataFrame([("walk",), ("jump",)], "string_label string")
    with pytest.raises(Exception):
        L.label_indexer(["walk", "sit"]).transform(df).collect()


def test_min_max_scaler(spark):
    train = spark.createDataFrame([([0.0, 5.0],), ([10.0, 5.0],)], "features array<double>")
    scaler = L.fit_scaler(L.with_vectors(train))
    new = L.with_vectors(spark.createDataFrame([([20.0, 7.0],)], "features array<double>"))
    out = scaler.transform(new).select(vector_to_array("scaled_features")).first()[0]
    assert out == [2.0, 0.5]


def test_hash_split_is_stable_and_matches_md5(spark):
    rows = [(1_000_000 + 10_000 * i, f"u{i % 7}", f"d_{i % 3}", ["walk", "sit"][i % 2]) for i in range(3000)]
    df = spark.createDataFrame(rows, "window_start_ms long, user_id string, device string, gt string")
    a = {tuple(r[:4]): (r["h"], r["split"]) for r in L.hash_split(df, WINDOW_KEYS).collect()}
    b = {tuple(r[:4]): (r["h"], r["split"]) for r in L.hash_split(df.repartition(11), WINDOW_KEYS).collect()}
    assert a == b
    for key, (h, split) in list(a.items())[:50]:
        text = "1234|" + "|".join(str(k) for k in key)
        want = int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)
        assert h == want
        assert split == ("train" if want % 100 < 70 else "test")
    test_share = sum(1 for _, s in a.values() if s == "test") / len(a)
    assert 0.25 <= test_share <= 0.35


def test_random_split_is_disjoint_and_complete(spark):
    df = spark.range(2000).withColumn("features", F.array(F.col("id").cast("double")))
    train, test = L.random_split(L.with_vectors(df))
    tr = {r["id"] for r in train.select("id").collect()}
    te = {r["id"] for r in test.select("id").collect()}
    assert not tr & te and len(tr | te) == 2000
    assert 0.25 <= len(te) / 2000 <= 0.35


def test_unknown_choices_are_rejected_before_any_work(spark):
    with pytest.raises(ValueError):
        TR.train_activity_model(spark, "/nonexistent/a", "/nonexistent/g", "/nonexistent/m",
                                "/nonexistent/v", profile="full", classifier="svm")
    with pytest.raises(ValueError):
        TR.train_activity_model(spark, "/nonexistent/a", "/nonexistent/g", "/nonexistent/m",
                                "/nonexistent/v", profile="core", classifier="dt")


def _beats_majority(pred):
    rows = pred.select("string_label", "predicted_label").collect()
    acc = sum(r[0] == r[1] for r in rows) / len(rows)
    counts = {}
    for r in rows:
        counts[r[0]] = counts.get(r[0], 0) + 1
    return acc, max(counts.values()) / len(rows)


@pytest.mark.parametrize("profile,kind", [("full", "dt"), ("full", "mlp"), ("basic", "mlp")])
def test_classifiers_beat_the_majority_class(spark, sf001, profile, kind):
    run = TR.holdout_for(spark, sf001, profile, kind)
    acc, majority = _beats_majority(run.predictions)
    assert acc > majority
    assert acc >= 0.9


def test_saved_model_predicts_the_same_and_checks_profile(spark, sf001, scratch):
    run = TR.holdout_for(spark, sf001, "full", "dt")
    path = os.path.join(scratch, "model")
    L.save_model(spark, run.model, path)
    L.save_model(spark, run.model, path)  # overwriting is allowed
    back = L.load_model(spark, path, expect_profile="full")
    before = {tuple(r[:4]): r[4] for r in run.predictions.select(*WINDOW_KEYS, "predicted_label").collect()}
    after = {tuple(r[:4]): r[4] for r in back.transform(run.test).select(*WINDOW_KEYS, "predicted_label").collect()}
    assert before == after
    with pytest.raises(ValueError, match="feature profile"):
        L.load_model(spark, path, expect_profile="basic")


def test_training_job_reports_and_saves(spark, sf001, scratch):
    model = os.path.join(scratch, "m")
    vocab = os.path.join(scratch, "v")
    summary = TR.train_activity_model(
        spark, f"{sf001}/acc_readings.parquet", f"{sf001}/gyr_readings.parquet", model, vocab,
        profile="basic", classifier="dt", verbose=False).first()
    assert summary["train_examples"] + summary["test_examples"] == summary["examples"]
    assert summary["accuracy"] > 0.5
    assert os.path.isdir(model) and os.path.isdir(vocab)
    assert L.load_model(spark, model, expect_profile="basic").labels == L.vocabulary_from_table(
        spark.read.parquet(vocab))


def test_scaled_features_lie_in_unit_interval(spark, sf001):
    rows = TR.scale_features(spark, sf001).collect()
    assert all(0.0 <= v <= 1.0 for r in rows for v in r["scaled"])


def test_hash_split_and_train_only_scaler(spark, sf001, scratch):
    summary = TR.train_activity_model(
        spark, f"{sf001}/acc_readings.parquet", f"{sf001}/gyr_readings.parquet",
        os.path.join(scratch, "m"), os.path.join(scratch, "v"), profile="full", classifier="dt",
        scaler_fit="train", split="hash", verbose=False).first()
    keys = TR.hash_split_examples(spark, sf001).groupBy("split").count().collect()
    by_side = {r["split"]: r["count"] for r in keys}
    assert summary["test_examples"] == by_side["test"]
    assert summary["train_examples"] == by_side["train"]
    assert summary["accuracy"] > 0.5
    with pytest.raises(ValueError):
        TR.train_activity_model(spark, "/nonexistent/a", "/nonexistent/g", "/nonexistent/m",
                                "/nonexistent/v", scaler_fit="test")

"""Choosing, adapting and using activity models.

Jobs that measure a model on people it has never seen, compare models on the same
held-out windows, train on the caller's own statistics or on raw text lines, and turn
a saved model's predictions into a diary.
"""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaitlab.operators import learning as L
from gaitlab.operators import windows as W
from gaitlab.operators.readings import number_rows
from gaitlab.plans import training as TR
from gaitlab.schema import ACC, AXES, GYR, SENSOR_PREFIX, SENSORS, WINDOW_KEYS, WINDOW_MS
from gaitlab.session import ensure_checkpoint_dir, scratch_path
from gaitlab.sources.feed import check_lines, check_times
from gaitlab.sources.tables import (
    FEED_TABLE,
    GROUP_FEED_TABLE,
    VOCAB_TABLE,
    read_sensor_tables,
    read_table,
    table_path,
)


def _right() -> Column:
    """How many predictions name the true activity."""
    return F.count(F.when(F.col("predicted_label") == F.col("string_label"), 1))


def _labels(spark: SparkSession, data_dir: str) -> list[str]:
    return L.vocabulary_from_table(read_table(spark, data_dir, VOCAB_TABLE))


# ---------------------------------------------------------------- new people


def split_users(examples: DataFrame, test_share: float = 1 - L.TRAIN_SHARE, seed: int = L.SEED) -> DataFrame:
    """One row per user: ``user_id`` and ``split``, 'test' for a random share of the users.

    Users are ordered by a seeded hash, so the same users give the same split on any
    cluster. At least one user is on each side; a single user is an error.
    """
    users = examples.select("user_id").distinct().withColumn("_h", F.xxhash64(F.lit(seed), "user_id"))
    ranked = number_rows(users, ["_h", "user_id"], "_rank").checkpoint()
    n = ranked.count()
    if n < 2:
        raise ValueError("holding out users takes at least two users with examples")
    tested = min(n - 1, max(1, round(test_share * n)))
    return ranked.select("user_id", F.when(F.col("_rank") <= tested, "test").otherwise("train").alias("split"))


def train_on_some_users(spark: SparkSession, acc: DataFrame, gyr: DataFrame, labels: list[str],
                        model_path: str, classifier: str | Estimator = "mlp", seed: int = L.SEED) -> DataFrame:
    """Train and save a model without the held-out users and measure it on their windows.

    Scaling ranges come from the training users alone. Returns one row per user: split,
    examples and, for held-out users, correct and accuracy. Prints the overall accuracy.
    """
    _, examples = TR.prepare_examples(spark, acc, gyr, "full")
    examples = examples.join(split_users(examples, seed=seed), "user_id").checkpoint()
    train, test = (examples.where(F.col("split") == side) for side in ("train", "test"))
    model = L.fit_model(train, L.fit_scaler(train), labels, classifier, "full", seed)
    L.save_model(spark, model, model_path)
    n = F.count(F.lit(1)).alias("examples")
    seen = train.groupBy("user_id", "split").agg(n, F.lit(None).cast("long").alias("correct"))
    new = model.transform(test).groupBy("user_id", "split").agg(n, _right().alias("correct")).checkpoint()
    total = new.agg(F.sum("correct") / F.sum("examples")).first()[0]
    print(f"accuracy on held-out users = {total}")
    return seen.union(new).withColumn("accuracy", F.col("correct") / F.col("examples"))


def train_by_user_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A perceptron's accuracy on each of the users held out from its training."""
    return train_on_some_users(spark, *read_sensor_tables(spark, data_dir), _labels(spark, data_dir),
                               scratch_path(spark, "model-new-users"))


# ---------------------------------------------------------------- comparing models


def _both_profiles(acc: DataFrame, gyr: DataFrame) -> DataFrame:
    """Examples with the feature vectors of both profiles, from one pass over the readings."""
    sides = [W.prefixed(W.window_features(readings), sensor, "full", extra=["n"])
             for readings, sensor in ((acc, ACC), (gyr, GYR))]
    fused = sides[0].join(sides[1], WINDOW_KEYS)

    def basic(name: str) -> Column:
        """Sample variances follow from population variances; the rest is in both profiles."""
        n = F.col(f"{name[:3]}_n")
        return F.col(name) * n / (n - 1) if "_var_" in name else F.col(name)

    usable = fused.where(W.complete_features(W.fused_columns("full")))
    return usable.select(
        *WINDOW_KEYS, F.col("gt").alias("string_label"),
        W.feature_array(W.fused_columns("full")).alias("full"),
        F.array(*[basic(name) for name in W.fused_columns("basic")]).alias("basic"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree and perceptron on both feature profiles, judged on the same held-out windows."""
    ensure_checkpoint_dir(spark)
    labels = _labels(spark, data_dir)
    train, test = L.random_split(_both_profiles(*read_sensor_tables(spark, data_dir)).checkpoint())
    train, test = train.checkpoint(), test.checkpoint()
    examples = train.count() + test.count()
    rows = []
    for profile in ("full", "basic"):
        own = lambda side: L.with_vectors(side.select("string_label", profile), profile)
        scaler = L.fit_scaler(own(train.union(test)))
        for kind in L.CLASSIFIERS:
            model = L.fit_model(own(train), scaler, labels, kind, profile)
            tested, correct = model.transform(own(test)).agg(F.count(F.lit(1)), _right()).first()
            rows.append((profile, kind, examples, tested, correct, correct / tested if tested else None))
    return spark.createDataFrame(
        rows, "profile string, classifier string, examples long, test_examples long, correct long, accuracy double")


# ---------------------------------------------------------------- own statistics, own classifier


def train_on_statistics(spark: SparkSession, acc: DataFrame, gyr: DataFrame, statistics: dict[str, Column],
                        classifier: Estimator, labels: list[str], model_path: str,
                        seed: int = L.SEED) -> DataFrame:
    """Train any ``pyspark.ml`` classifier on any aggregates of a window's readings.

    ``statistics`` maps names to aggregate columns over readings; each is computed per
    sensor, as ``acc_<name>`` and ``gyr_<name>``. The model is fitted on a random 70 % of
    the windows and saved with the names of its statistics. Windows with an undefined
    statistic are left out. Returns every example with its statistics, split and predicted_label.
    """
    ensure_checkpoint_dir(spark)

    def side(readings: DataFrame, sensor: str) -> DataFrame:
        named = [column.alias(f"{SENSOR_PREFIX[sensor]}_{name}") for name, column in statistics.items()]
        return W.feature_readings(readings).groupBy(*WINDOW_KEYS).agg(*named)

    names = [f"{SENSOR_PREFIX[sensor]}_{name}" for sensor in SENSORS for name in statistics]
    fused = side(acc, ACC).join(side(gyr, GYR), WINDOW_KEYS).where(W.complete_features(names))
    examples = fused.select(*WINDOW_KEYS, *names, F.col("gt").alias("string_label")).checkpoint()
    train, test = L.random_split(examples, seed)
    split = train.withColumn("split", F.lit("train")).union(test.withColumn("split", F.lit("test")))
    split = L.with_vectors(split.withColumn("features", W.feature_array(names))).checkpoint()
    train = split.where(F.col("split") == "train")
    model = L.fit_model(train, L.fit_scaler(train), labels, classifier, "own", seed, features=names)
    L.save_model(spark, model, model_path)
    scored = model.transform(split)
    accuracy = scored.where(F.col("split") == "test").agg(_right() / F.count(F.lit(1))).first()[0]
    print(f"test accuracy = {accuracy}")
    return scored.select(*WINDOW_KEYS, *names, "split", "predicted_label")


def train_custom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random forest on the smallest, largest and mean magnitude of each window's readings.

    Magnitudes do not depend on how a phone is turned.
    """
    size = F.sqrt(sum((F.col(axis) * F.col(axis) for axis in AXES[1:]), F.col(AXES[0]) * F.col(AXES[0])))
    statistics = {"min": F.min(size), "max": F.max(size), "mean": F.avg(size)}
    return train_on_statistics(
        spark, *read_sensor_tables(spark, data_dir), statistics, RandomForestClassifier(seed=L.SEED),
        _labels(spark, data_dir), scratch_path(spark, "model-magnitudes"))


# ---------------------------------------------------------------- raw lines


def train_on_lines(spark: SparkSession, lines: DataFrame, model_path: str, vocab_path: str, **choices) -> DataFrame:
    """Train on raw tagged lines (column ``value``), as :func:`training.train_on_readings` does.

    Headers are skipped wherever they occur and unreadable lines are counted. Adds
    ``used_lines`` (labelled, of a known sensor) and ``rejected_lines`` to the summary.
    """
    ensure_checkpoint_dir(spark)
    checked = check_times(check_lines(lines, keep=()))
    # decoded once, read by the counts and by both sensors' features
    checked = checked.select("reason", "sensor", "arrival_ms", *AXES, "user_id", "device", "gt").checkpoint()
    good = checked.where(F.col("reason").isNull() & F.col("sensor").isin(*SENSORS))
    used = W.feature_readings(good).count()
    rejected = checked.where("reason <> 'header'").count()
    acc, gyr = (good.where(F.col("sensor") == sensor) for sensor in (ACC, GYR))
    summary = TR.train_on_readings(spark, acc, gyr, model_path, vocab_path, **choices)
    return summary.select(F.lit(used).cast("long").alias("used_lines"),
                          F.lit(rejected).cast("long").alias("rejected_lines"), "*")


def train_from_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A perceptron trained on the recorded lines of both live feeds."""
    lines = read_table(spark, data_dir, FEED_TABLE).select("value").union(
        read_table(spark, data_dir, GROUP_FEED_TABLE).select("value"))
    return train_on_lines(spark, lines, scratch_path(spark, "model-lines"), table_path(data_dir, VOCAB_TABLE))


# ---------------------------------------------------------------- diary


def episodes(scored: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Unbroken runs of windows of one phone with the same predicted activity.

    scored has window_start_ms, user_id, device and predicted_label, one row per window.
    """
    by_time = Window.partitionBy("user_id", "device").orderBy("window_start_ms")
    goes_on = (F.lag("window_start_ms").over(by_time) == F.col("window_start_ms") - window_ms) & (
        F.lag("predicted_label").over(by_time) == F.col("predicted_label"))
    begun = scored.withColumn("_new", F.when(goes_on, 0).otherwise(1))
    numbered = begun.withColumn("_episode", F.sum("_new").over(by_time))
    return numbered.groupBy("user_id", "device", "_episode").agg(
        F.min("window_start_ms").alias("start_ms"),
        (F.max("window_start_ms") + window_ms).alias("end_ms"),
        F.first("predicted_label").alias("activity"),
        F.count(F.lit(1)).alias("windows")).drop("_episode")


def activity_episodes(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """What each phone's owner did, from when to when, by a saved model."""
    model_path = model_path or TR.saved_model_for(spark, data_dir)
    return episodes(TR.score_windows(spark, *read_sensor_tables(spark, data_dir), model_path))

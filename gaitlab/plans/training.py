"""Training, evaluation and batch scoring jobs.

Examples are fused labelled windows whose features are all defined; each
carries its activity as ``string_label`` and its features as an ordered array
and vector. The training job fits the label vocabulary (or reuses a saved one),
fits min-max ranges over all examples, splits 70/30 at random with a fixed
seed, fits a decision tree or perceptron on the training part, evaluates it on
the test part and saves the model.

The fused windows are computed in one pass over the readings and checkpointed
once to the session's checkpoint folder. The examples, the count of windows
left out for an undefined feature, the scaler fit, the split and every
classifier iteration read that checkpoint, which both cuts the feature lineage
and keeps the random split stable if executors are lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaitlab.functions.moments import get_profile
from gaitlab.operators import learning as L
from gaitlab.operators import windows as W
from gaitlab.schema import WINDOW_KEYS
from gaitlab.session import ensure_checkpoint_dir, scratch_path
from gaitlab.sources.tables import (
    RECORDING_FORMATS,
    VOCAB_TABLE,
    read_recordings,
    read_sensor_tables,
    read_table,
    table_path,
)

MAX_ITER = 1000


def fused_examples(acc: DataFrame, gyr: DataFrame, profile: str = "full",
                   labelled_only: bool = True,
                   keys: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(fused windows, usable examples with ``base_features``) for a feature profile."""
    keys = keys or WINDOW_KEYS
    fused = W.fused_windows(acc, gyr, profile, keys, labelled_only)
    return fused, examples_from_fused(fused, profile, keys)


@dataclass
class Holdout:
    """One train/test run: examples, splits, model and test predictions."""

    examples: DataFrame
    train: DataFrame
    test: DataFrame
    scaler: object
    model: L.TrainedModel
    predictions: DataFrame
    dropped_windows: int | None = None


def prepare_examples(spark: SparkSession, acc: DataFrame, gyr: DataFrame,
                     profile: str) -> tuple[DataFrame, DataFrame]:
    """(fused windows, usable examples), both read from one checkpoint.

    The fused windows are computed once -- one pass over the readings -- and
    checkpointed; the examples (windows with every feature defined) and the
    count of left-out windows are cheap reads of that checkpoint.
    """
    ensure_checkpoint_dir(spark)
    fused = W.fused_windows(acc, gyr, profile).checkpoint(eager=True)
    return fused, examples_from_fused(fused, profile)


def examples_from_fused(fused: DataFrame, profile: str = "full",
                        keys: list[str] | None = None) -> DataFrame:
    """Usable examples of fused windows: every feature defined, with arrays and vectors."""
    keys = keys or WINDOW_KEYS
    cols = W.fused_columns(profile)
    usable = fused.where(W.complete_features(cols)).select(
        *keys, W.feature_array(cols).alias("features"))
    if "gt" in keys:
        usable = usable.withColumn("string_label", F.col("gt"))
    return L.with_vectors(usable)


SCALER_FITS = ("all", "train")
SPLITS = ("random", "hash")


def check_options(scaler_fit: str, split: str) -> None:
    """Reject unknown scaler-fit or split choices before any job starts."""
    if scaler_fit not in SCALER_FITS:
        raise ValueError(f"scaler_fit must be one of {list(SCALER_FITS)}, not {scaler_fit!r}")
    if split not in SPLITS:
        raise ValueError(f"split must be one of {list(SPLITS)}, not {split!r}")


def split_examples_by(examples: DataFrame, split: str = "random",
                      seed: int = L.SEED) -> tuple[DataFrame, DataFrame]:
    """70/30 train/test: ``random`` by example, or ``hash`` of the window key
    (the same windows on the same side on any cluster)."""
    if split == "random":
        return L.random_split(examples, seed)
    marked = L.hash_split(examples, WINDOW_KEYS, seed)
    return (marked.where(F.col("split") == "train").drop("h", "split"),
            marked.where(F.col("split") == "test").drop("h", "split"))


def run_holdout(spark: SparkSession, examples: DataFrame, labels: list[str], kind: str,
                profile: str, seed: int = L.SEED, max_iter: int = MAX_ITER,
                scaler_fit: str = "all", split: str = "random") -> Holdout:
    """Fit min-max ranges, split, fit on train and predict test.

    ``scaler_fit="all"`` takes the ranges over every example; ``"train"``
    takes them over the training part only, so no test value shapes the model.
    """
    check_options(scaler_fit, split)
    train, test = split_examples_by(examples, split, seed)
    scaler = L.fit_scaler(examples if scaler_fit == "all" else train)
    model = L.fit_model(train, scaler, labels, kind, profile, seed, max_iter)
    predictions = model.transform(test)
    return Holdout(examples, train, test, scaler, model, predictions)


def holdout_for(spark: SparkSession, data_dir: str, profile: str = "full", kind: str = "mlp",
                seed: int = L.SEED, max_iter: int = MAX_ITER) -> Holdout:
    """The train/test run of a data folder, as its tables are now."""
    get_profile(profile)
    L.check_classifier(kind)
    acc, gyr = read_sensor_tables(spark, data_dir)
    _, examples = prepare_examples(spark, acc, gyr, profile)
    labels = L.vocabulary_from_table(read_table(spark, data_dir, VOCAB_TABLE))
    return run_holdout(spark, examples, labels, kind, profile, seed, max_iter)


# ---------------------------------------------------------------- the training job


def train_on_readings(spark: SparkSession, acc: DataFrame, gyr: DataFrame, model_path: str,
                      vocab_path: str, profile: str = "full", classifier: str = "mlp",
                      seed: int = L.SEED, max_iter: int = MAX_ITER,
                      scaler_fit: str = "all", split: str = "random",
                      verbose: bool = True) -> DataFrame:
    """Readings of both sensors to a saved, evaluated activity classifier.

    Reuses the vocabulary saved at ``vocab_path`` (a ``label_index, activity``
    table) or fits one and saves it there. Overwrites the model at
    ``model_path``. Prints the example count, the vocabulary, 20 test
    predictions and the accuracy. Returns one summary row: examples,
    dropped_windows, train_examples, test_examples, accuracy.

    ``scaler_fit`` and ``split`` are passed to :func:`run_holdout` and
    :func:`split_examples_by`; ``classifier`` may be any ``pyspark.ml`` classifier.
    Unknown choices are rejected before any work.
    """
    get_profile(profile)
    L.check_classifier(classifier)
    check_options(scaler_fit, split)
    fused, examples = prepare_examples(spark, acc, gyr, profile)
    cols = W.fused_columns(profile)
    dropped = fused.where(~W.complete_features(cols)).count()
    n_examples = examples.count()
    labels, fresh = L.load_or_fit_vocabulary(spark, vocab_path, examples)
    if verbose:
        print(f"examples: {n_examples}")
        print(f"labels ({'fitted' if fresh else 'saved'}): {labels}")
    run = run_holdout(spark, examples, labels, classifier, profile, seed, max_iter,
                      scaler_fit, split)
    L.save_model(spark, run.model, model_path)
    scored = run.predictions.select(
        *WINDOW_KEYS, "string_label", "predicted_label", "scaled_features")
    if verbose:
        scored.orderBy(*WINDOW_KEYS).show(20, truncate=60)
    stats = run.predictions.agg(
        F.count(F.lit(1)).alias("test_examples"),
        F.sum((F.col("predicted_label") == F.col("string_label")).cast("long")).alias("correct"),
    ).first()
    n_test = stats["test_examples"]
    accuracy = (stats["correct"] or 0) / n_test if n_test else None
    if verbose:
        print(f"test accuracy = {accuracy}")
    return spark.createDataFrame(
        [(n_examples, dropped, n_examples - n_test, n_test, accuracy)],
        "examples bigint, dropped_windows bigint, train_examples bigint, "
        "test_examples bigint, accuracy double")


def train_activity_model(spark: SparkSession, acc_path: str, gyr_path: str, model_path: str,
                         vocab_path: str, profile: str = "full", classifier: str = "mlp",
                         fmt: str = "parquet", **choices) -> DataFrame:
    """Recordings to a saved, evaluated activity classifier.

    ``fmt`` is ``"parquet"``, ``"csv"`` (headed recording files) or ``"text"`` (fields by
    position, no header). The other choices are those of :func:`train_on_readings`.
    Unknown ones are rejected before any work.
    """
    get_profile(profile)
    L.check_classifier(classifier)
    check_options(choices.get("scaler_fit", "all"), choices.get("split", "random"))
    if fmt not in RECORDING_FORMATS:
        raise ValueError(f"unknown recording format {fmt!r}; expected one of {list(RECORDING_FORMATS)}")
    return train_on_readings(spark, read_recordings(spark, acc_path, fmt),
                             read_recordings(spark, gyr_path, fmt), model_path, vocab_path,
                             profile, classifier, **choices)


def _train_job(spark: SparkSession, data_dir: str, profile: str, kind: str) -> DataFrame:
    return train_activity_model(
        spark, table_path(data_dir, "acc_readings"), table_path(data_dir, "gyr_readings"),
        scratch_path(spark, f"model-{profile}-{kind}"), table_path(data_dir, VOCAB_TABLE),
        profile=profile, classifier=kind)


def train_activity_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training job with the perceptron on the 30 full-profile features."""
    return _train_job(spark, data_dir, "full", "mlp")


def train_activity_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training job with the decision tree on the 30 full-profile features."""
    return _train_job(spark, data_dir, "full", "dt")


def train_basic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training job with the decision tree on the 18 basic-profile features."""
    return _train_job(spark, data_dir, "basic", "dt")


# ---------------------------------------------------------------- pieces of the job


def _examples(spark: SparkSession, data_dir: str, profile: str = "full") -> DataFrame:
    acc, gyr = read_sensor_tables(spark, data_dir)
    return fused_examples(acc, gyr, profile)[1]


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary a fresh fit would produce, with each activity's example count.

    One pass: examples are counted per activity, and the (one row per
    activity) counts are ranked by descending count, then by name.
    """
    counts = _examples(spark, data_dir).groupBy(F.col("string_label").alias("activity")).agg(
        F.count(F.lit(1)).alias("windows"))
    rank = Window.orderBy(F.col("windows").desc(), F.col("activity").asc())
    return counts.select((F.row_number().over(rank) - 1).cast("int").alias("label_index"),
                         "activity", "windows")


def scaler_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of every feature position over all examples."""
    examples = _examples(spark, data_dir)
    cols = W.fused_columns("full")
    arr = F.col("features")
    stats = examples.agg(
        *[F.min(arr[i]).alias(f"min_{i}") for i in range(len(cols))],
        *[F.max(arr[i]).alias(f"max_{i}") for i in range(len(cols))],
    )
    stack = ", ".join(f"{i}, '{c}', min_{i}, max_{i}" for i, c in enumerate(cols))
    return stats.selectExpr(
        f"stack({len(cols)}, {stack}) as (position, feature, min_value, max_value)"
    ).select(F.col("position").cast("int"), "feature", "min_value", "max_value")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every example's features rescaled to [0, 1] by the ranges over all examples."""
    # read twice, by the fit and by the scaling
    _, examples = prepare_examples(spark, *read_sensor_tables(spark, data_dir), "full")
    scaled = L.fit_scaler(examples).transform(examples)
    return L.scaled_array(scaled).select(*WINDOW_KEYS, "scaled")


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each example assigned to 'train' or 'test', 70/30 at random with seed 1234."""
    ensure_checkpoint_dir(spark)
    examples = _examples(spark, data_dir).select(*WINDOW_KEYS, "base_features").checkpoint(eager=True)
    train, test = L.random_split(examples)
    return train.select(*WINDOW_KEYS, F.lit("train").alias("split")).unionByName(
        test.select(*WINDOW_KEYS, F.lit("test").alias("split")))


def hash_split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each example's seeded key hash and its reproducible 70/30 side."""
    examples = _examples(spark, data_dir).select(*WINDOW_KEYS)
    return L.hash_split(examples, WINDOW_KEYS).select(*WINDOW_KEYS, "h", "split")


def encode_decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each example's class index in the saved vocabulary and the activity decoded back."""
    labels = L.vocabulary_from_table(read_table(spark, data_dir, VOCAB_TABLE))
    examples = _examples(spark, data_dir).select(*WINDOW_KEYS, "string_label")
    indexed = L.label_indexer(labels).transform(examples)
    decoded = L.label_decoder(labels).setInputCol("label").setOutputCol("decoded").transform(indexed)
    return decoded.select(*WINDOW_KEYS, F.col("label").cast("int").alias("label_index"), "decoded")


def _test_predictions(spark: SparkSession, data_dir: str, profile: str, kind: str) -> DataFrame:
    run = holdout_for(spark, data_dir, profile, kind)
    return run.predictions.select(*WINDOW_KEYS, "string_label", "predicted_label")


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a decision tree on scaled full-profile examples."""
    return _test_predictions(spark, data_dir, "full", "dt")


def train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a 30-60-6 perceptron on scaled full-profile examples."""
    return _test_predictions(spark, data_dir, "full", "mlp")


def train_mlp_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of an 18-60-6 perceptron on scaled basic-profile examples."""
    return _test_predictions(spark, data_dir, "basic", "mlp")


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 test predictions by window key, with scaled features."""
    run = holdout_for(spark, data_dir, "full", "mlp")
    preview = run.predictions.orderBy(*WINDOW_KEYS).limit(20)
    return L.scaled_array(preview).select(
        *WINDOW_KEYS, "string_label", "predicted_label", "scaled")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions counted per true and predicted activity."""
    run = holdout_for(spark, data_dir, "full", "mlp")
    return run.predictions.groupBy("string_label", "predicted_label").agg(
        F.count(F.lit(1)).alias("n"))


def per_user_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of each user's windows."""
    run = holdout_for(spark, data_dir, "full", "mlp")
    return run.predictions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("test_windows"),
        F.sum((F.col("predicted_label") == F.col("string_label")).cast("long")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("test_windows"))


def reload_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the trained perceptron, load it back and count test predictions that agree."""
    run = holdout_for(spark, data_dir, "full", "mlp")
    path = scratch_path(spark, "model-reload")
    L.save_model(spark, run.model, path)
    reloaded = L.load_model(spark, path, expect_profile="full")
    before = run.predictions.select(*WINDOW_KEYS, F.col("predicted_label").alias("_before"))
    after = reloaded.transform(run.test).select(*WINDOW_KEYS, F.col("predicted_label").alias("_after"))
    both = before.join(after, WINDOW_KEYS, "full_outer")
    return both.agg(
        F.count(F.lit(1)).alias("test_windows"),
        F.sum((F.col("_before") == F.col("_after")).cast("long")).alias("agreeing"),
    ).select("test_windows", F.coalesce("agreeing", F.lit(0)).cast("bigint").alias("agreeing"))


# ---------------------------------------------------------------- saved models


def score_windows(spark: SparkSession, acc: DataFrame, gyr: DataFrame, model_path: str,
                  profile: str = "full") -> DataFrame:
    """Predict every fused window (any label) with a saved model of the same profile."""
    model = L.load_model(spark, model_path, expect_profile=profile)
    keys = ["window_start_ms", "user_id", "device"]
    _, examples = fused_examples(acc, gyr, profile, labelled_only=False, keys=keys)
    return model.transform(examples).select(*keys, "predicted_label")


def evaluate_model(spark: SparkSession, acc: DataFrame, gyr: DataFrame, model_path: str,
                   profile: str = "full") -> DataFrame:
    """Accuracy of a saved model on every labelled fused example."""
    model = L.load_model(spark, model_path, expect_profile=profile)
    _, examples = fused_examples(acc, gyr, profile)
    scored = model.transform(examples)
    return scored.agg(
        F.count(F.lit(1)).alias("examples"),
        F.coalesce(F.sum((F.col("predicted_label") == F.col("string_label")).cast("long")),
                   F.lit(0)).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("examples"))


def saved_model_for(spark: SparkSession, data_dir: str, profile: str = "full",
                    kind: str = "mlp") -> str:
    """Path of a model trained on a data folder's recordings and saved under the
    checkpoint root."""
    run = holdout_for(spark, data_dir, profile, kind)
    path = scratch_path(spark, f"saved-model-{profile}-{kind}")
    L.save_model(spark, run.model, path)
    return path


def score_recordings(spark: SparkSession, data_dir: str, model_path: str | None = None,
                     out_path: str | None = None) -> DataFrame:
    """Predict every fused window of the recordings, labelled or not, with a saved model.

    The predictions are written as a Parquet table (``out_path``, or a fresh
    folder under the checkpoint root) and read back from it.
    """
    model_path = model_path or saved_model_for(spark, data_dir)
    acc, gyr = read_sensor_tables(spark, data_dir)
    scored = score_windows(spark, acc, gyr, model_path)
    target = out_path or scratch_path(spark, "scored-windows")
    scored.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def evaluate_saved_model(spark: SparkSession, data_dir: str,
                         model_path: str | None = None) -> DataFrame:
    """Accuracy of a saved model on all labelled fused windows of the recordings."""
    model_path = model_path or saved_model_for(spark, data_dir)
    acc, gyr = read_sensor_tables(spark, data_dir)
    return evaluate_model(spark, acc, gyr, model_path)

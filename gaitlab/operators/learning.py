"""Spark ML building blocks for activity classifiers.

A trained model is one ``PipelineModel`` -- min-max scaler, classifier and label
decoder -- plus the label vocabulary (class index to activity) and a small
record of the feature layout it was trained on. The record is checked on load,
so a model trained on one feature profile cannot silently score another.

Column conventions: ``base_features`` is the unscaled feature vector,
``scaled_features`` the scaled one, ``string_label`` the true activity,
``label`` its class index, ``prediction`` the predicted index and
``predicted_label`` the predicted activity.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, MultilayerPerceptronClassifier
from pyspark.ml.feature import IndexToString, MinMaxScaler, MinMaxScalerModel, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitlab.functions.moments import get_profile
from gaitlab.operators.windows import fused_columns
from gaitlab.schema import WINDOW_MS

CLASSIFIERS = ("dt", "mlp")
SEED = 1234
TRAIN_SHARE = 0.7


def check_classifier(kind: str | Estimator) -> str | Estimator:
    """Reject an unknown classifier kind before any job starts."""
    if not isinstance(kind, Estimator) and kind not in CLASSIFIERS:
        raise ValueError(f"unknown classifier {kind!r}; expected one of {list(CLASSIFIERS)}")
    return kind


def with_vectors(examples: DataFrame, array_col: str = "features") -> DataFrame:
    """Add ``base_features``, the feature array as a dense ML vector."""
    return examples.withColumn("base_features", array_to_vector(F.col(array_col)))


# ---------------------------------------------------------------- vocabulary


def vocabulary_from_table(vocab: DataFrame) -> list[str]:
    """Activities in class-index order from a saved (label_index, activity) table.

    The vocabulary is a handful of rows, so it is read to the driver to build
    the indexer; the indexes must run 0..k-1 without gaps.
    """
    rows = vocab.select("label_index", "activity").orderBy("label_index").collect()
    labels = [r["activity"] for r in rows]
    if [r["label_index"] for r in rows] != list(range(len(rows))):
        raise ValueError("label vocabulary indexes must run 0..k-1")
    return labels


def fit_vocabulary(examples: DataFrame, label_col: str = "string_label") -> list[str]:
    """Labels ordered by descending example count, equal counts in ascending byte order."""
    counts = examples.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n"))
    rows = counts.orderBy(F.col("_n").desc(), F.col(label_col).asc()).collect()
    return [r[label_col] for r in rows]


def vocabulary_frame(spark: SparkSession, labels: Sequence[str]) -> DataFrame:
    """A ``label_index, activity`` table of a vocabulary, the form in which it is saved."""
    return spark.createDataFrame(
        [(i, a) for i, a in enumerate(labels)], "label_index int, activity string")


def load_or_fit_vocabulary(spark: SparkSession, vocab_path: str, examples: DataFrame,
                           label_col: str = "string_label") -> tuple[list[str], bool]:
    """Reuse the saved vocabulary at ``vocab_path``; otherwise fit one and save it there.

    Returns the labels and whether they were newly fitted.
    """
    try:
        return vocabulary_from_table(spark.read.parquet(vocab_path)), False
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    labels = fit_vocabulary(examples, label_col)
    vocabulary_frame(spark, labels).coalesce(1).write.mode("errorifexists").parquet(vocab_path)
    return labels, True


def label_indexer(labels: Sequence[str], input_col: str = "string_label",
                  output_col: str = "label") -> StringIndexerModel:
    """Indexer from a fixed vocabulary; an activity outside it is an error."""
    return StringIndexerModel.from_labels(
        list(labels), inputCol=input_col, outputCol=output_col, handleInvalid="error")


def label_decoder(labels: Sequence[str]) -> IndexToString:
    """Turns a predicted class index back into its activity name (``predicted_label``)."""
    return IndexToString(inputCol="prediction", outputCol="predicted_label", labels=list(labels))


# ---------------------------------------------------------------- scaling and splits


def fit_scaler(examples: DataFrame) -> MinMaxScalerModel:
    """Min-max ranges of every feature position over the given examples.

    A constant feature maps to 0.5; values outside the fitted range are not clipped.
    """
    return MinMaxScaler(inputCol="base_features", outputCol="scaled_features").fit(examples)


def random_split(examples: DataFrame, seed: int = SEED,
                 train_share: float = TRAIN_SHARE) -> tuple[DataFrame, DataFrame]:
    """Unstratified random split by example (repeatable for the same input partitioning)."""
    train, test = examples.randomSplit([train_share, 1.0 - train_share], seed)
    return train, test


def hash_bucket(keys: Sequence[str], seed: int = SEED):
    """First 8 hex digits of MD5('<seed>|k1|k2|...') as an unsigned integer."""
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_split(examples: DataFrame, keys: Sequence[str], seed: int = SEED,
               train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``h`` and ``split``: a seeded hash of the key decides train or test.

    The split depends only on the key, not on partitioning or row order, so it is
    repeatable on any cluster and keeps a window on the same side across runs.
    """
    cut = int(round(train_share * 100))
    h = hash_bucket(keys, seed)
    return examples.withColumn("h", h).withColumn(
        "split", F.when(F.pmod(F.col("h"), F.lit(100)) < F.lit(cut), F.lit("train")).otherwise(F.lit("test")))


# ---------------------------------------------------------------- classifiers


def classifier(kind: str | Estimator, n_features: int, n_labels: int, seed: int = SEED,
               max_iter: int = 1000, block_size: int = 128):
    """A decision tree (gini, depth 5, 32 bins) or a perceptron with layers
    (features, 60, labels), both seeded; or the caller's own ``pyspark.ml`` classifier."""
    check_classifier(kind)
    if isinstance(kind, Estimator):
        return kind.copy({kind.featuresCol: "scaled_features", kind.labelCol: "label",
                          kind.predictionCol: "prediction"})
    if kind == "dt":
        return DecisionTreeClassifier(
            featuresCol="scaled_features", labelCol="label", predictionCol="prediction",
            impurity="gini", maxDepth=5, maxBins=32, seed=seed)
    return MultilayerPerceptronClassifier(
        featuresCol="scaled_features", labelCol="label", predictionCol="prediction",
        layers=[n_features, 60, n_labels], blockSize=block_size, maxIter=max_iter, seed=seed)


@dataclass
class TrainedModel:
    """A fitted scoring pipeline (scaler, classifier, decoder) and what it was trained on."""

    pipeline: PipelineModel
    labels: list[str]
    profile: str
    normalize: bool = False
    window_ms: int = WINDOW_MS
    features: Sequence[str] | None = None  # names of the caller's own statistics

    def layout(self) -> dict:
        return {
            "profile": self.profile,
            "features": list(self.features or feature_layout(self.profile)),
            "normalize": self.normalize,
            "window_ms": self.window_ms,
            "labels": self.labels,
        }

    def transform(self, examples: DataFrame) -> DataFrame:
        """Score examples carrying ``base_features``; adds ``prediction`` and ``predicted_label``."""
        return self.pipeline.transform(examples)


def feature_layout(profile: str) -> list[str]:
    """Names of a fused example's features in vector order: accelerometer block, then gyroscope block."""
    return fused_columns(profile)


def fit_model(train: DataFrame, scaler: MinMaxScalerModel, labels: Sequence[str],
              kind: str | Estimator, profile: str, seed: int = SEED, max_iter: int = 1000,
              features: Sequence[str] | None = None) -> TrainedModel:
    """Fit the classifier on indexed, scaled training examples.

    ``features`` names the caller's own statistics where the examples hold those
    instead of a built-in profile; ``profile`` is then a name of the caller's choice.
    """
    n_features = len(features or feature_layout(profile))
    indexed = label_indexer(labels).transform(train)
    clf = classifier(kind, n_features, len(labels), seed, max_iter)
    fitted = Pipeline(stages=[scaler, clf]).fit(indexed)
    pipeline = PipelineModel(stages=[*fitted.stages, label_decoder(labels)])
    return TrainedModel(pipeline, list(labels), profile if features else get_profile(profile).name,
                        features=features)


# ---------------------------------------------------------------- persistence


def _layout_path(model_path: str) -> str:
    return model_path.rstrip("/") + "_layout"


def save_model(spark: SparkSession, model: TrainedModel, model_path: str) -> None:
    """Overwrite the pipeline at ``model_path`` and its layout record beside it."""
    model.pipeline.write().overwrite().save(model_path)
    record = spark.createDataFrame([(json.dumps(model.layout()),)], "layout string")
    record.coalesce(1).write.mode("overwrite").text(_layout_path(model_path))


def load_model(spark: SparkSession, model_path: str, expect_profile: str | None = None,
               window_ms: int = WINDOW_MS) -> TrainedModel:
    """Load a saved model; one of another feature profile or window length is rejected.

    Skew and kurtosis sums grow with the window, so a model reads windows of its own length only.
    """
    pipeline = PipelineModel.load(model_path)
    text = spark.read.text(_layout_path(model_path)).first()["value"]
    layout = json.loads(text)
    if layout["window_ms"] != window_ms:
        raise ValueError(
            f"model at {model_path} was trained on windows of {layout['window_ms']} ms, not {window_ms} ms")
    if expect_profile is not None:
        want = get_profile(expect_profile).name
        if layout["profile"] != want or layout["features"] != feature_layout(want):
            raise ValueError(
                f"model at {model_path} was trained on the {layout['profile']!r} feature "
                f"profile, not {want!r}")
    return TrainedModel(pipeline, layout["labels"], layout["profile"], layout["normalize"],
                        layout["window_ms"], layout["features"])


def scaled_array(df: DataFrame, col: str = "scaled_features") -> DataFrame:
    """Add ``scaled``, the scaled feature vector as an ``array<double>``."""
    return df.withColumn("scaled", vector_to_array(F.col(col)))
